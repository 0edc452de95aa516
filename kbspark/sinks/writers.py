"""Writers for stored objects, the ledger, the warehouse export and ticket runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kbspark.sinks.files import exists, touch
from kbspark.sources.ledger import LEDGER_CSV_OPTIONS

log = logging.getLogger(__name__)

# Text form of processed_at in the ledger: milliseconds and a numeric zone offset.
LEDGER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"
DONE_MARKER = "_RUN_DONE"
# CSV that gives every text back as it was, and keeps empty texts apart from NULL, which is written as a mark that no text is.
EXACT_CSV_OPTIONS = LEDGER_CSV_OPTIONS | {"quoteAll": "true", "emptyValue": "", "nullValue": "null:7c9e2f0b5f5e4b7aa1d3"}


def stored_keys(spark: SparkSession, target: str, key: str) -> DataFrame | None:
    """Keys already written under ``target`` (a Parquet object store), or None if it is empty."""
    if not exists(spark, target):
        return None
    return spark.read.parquet(target).select(key).distinct()


def append_new_objects(objects: DataFrame, target: str, key: str = "blob_path") -> int:
    """Append objects whose ``key`` is not stored under ``target`` yet; existing ones are never
    replaced. Returns the number of objects written."""
    spark = objects.sparkSession
    done = stored_keys(spark, target, key)
    new = objects if done is None else objects.join(done, on=key, how="left_anti")
    written = Observation()
    new.observe(written, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(target)
    return written.get["n"]


def append_ledger(rows: DataFrame, target: str, run_id: str) -> bool:
    """Append one run's ``file_name, classification, processed_at`` to the CSV ledger at ``target``.

    Each run goes to its own folder and is marked done after the write; appending the same run
    again adds nothing, and a half-written attempt is overwritten. Returns True if it wrote.
    """
    spark = rows.sparkSession
    run_dir = f"{target.rstrip('/')}/run_id={run_id}"
    if exists(spark, f"{run_dir}/{DONE_MARKER}"):
        log.info("ledger run %s already appended", run_id)
        return False
    as_text = rows.select(
        "file_name",
        "classification",
        F.when(
            F.col("processed_at").isNotNull(), F.date_format(F.col("processed_at"), LEDGER_TIME_FORMAT)
        ).alias("processed_at"),
    )
    as_text.write.mode("overwrite").options(**LEDGER_CSV_OPTIONS).csv(run_dir)
    touch(spark, f"{run_dir}/{DONE_MARKER}")
    return True


def write_partition(
    rows: DataFrame, target: str, column: str, value, file_format: str = "parquet", options: dict[str, str] | None = None
) -> str:
    """Replace the rows of one partition (``target/column=value``), leaving other partitions alone.

    Used for the warehouse export (keyed by run id) and for ticket runs (keyed by run time): a
    repeated run leaves a single copy. Errors propagate, an unknown ``file_format`` included.
    """
    path = f"{target.rstrip('/')}/{column}={value}"
    rows.drop(column).write.mode("overwrite").format(file_format).options(**(options or {})).save(path)
    return path


def newest_rows(rows: DataFrame, key: str, run: str = "run_id") -> DataFrame:
    """One row per ``key``: that of its latest run. ``run`` is a column that sorts by time, such as the
    ``processed_at`` of warehouse rows, whose run ids may have any form."""
    return rows.join(rows.groupBy(key).agg(F.max(run).alias(run)), on=[key, run])


def with_replacements(base: DataFrame, target: str, key: str = "blob_path") -> DataFrame:
    """``base`` with the rows replaced by later runs written under ``target`` (see :func:`write_partition`).

    A replacement costs a write of the changed rows only; readers merge them in by key.
    """
    if not exists(base.sparkSession, target):
        return base
    changed = newest_rows(base.sparkSession.read.parquet(target), key).select(*base.columns)
    return base.join(changed.select(key), on=key, how="left_anti").unionByName(changed)
