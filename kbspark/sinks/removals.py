"""Removing rows from stores that are only ever appended to.

A removal is a mark: the key and the time from which the row counts as gone. Marks are small, no stored file is
rewritten, and readers leave marked rows out. To free the space, write what :func:`without_removed` returns
to a new folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbspark.sinks.files import exists
from kbspark.sinks.writers import write_partition


def mark_removed(keys: DataFrame, target: str, run_id: str) -> None:
    """Mark the keys in the only column of ``keys`` as removed now. Null keys mark nothing; a repeated run marks once."""
    write_partition(keys.dropna().distinct().withColumn("removed_at", F.current_timestamp()), target, "run_id", run_id)


def without_removed(rows: DataFrame, target: str, key: str, written_at: Column | None = None) -> DataFrame:
    """``rows`` without those whose ``key`` is marked under ``target``.

    With ``written_at``, rows written after the mark stay, so a key can come back; a null time counts as before it.
    Rows with a null key stay.
    """
    if not exists(rows.sparkSession, target):
        return rows
    marks = rows.sparkSession.read.parquet(target)
    last = marks.groupBy(F.col(key).alias("removed_key")).agg(F.max("removed_at").alias("removed_at"))
    gone = F.col(key) == F.col("removed_key")
    if written_at is not None:
        gone &= written_at.isNull() | (written_at <= F.col("removed_at"))
    return rows.join(last, gone, "left_anti")
