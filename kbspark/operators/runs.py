"""Gold runs of embedded tickets and the points of the vector collection built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kbspark.functions.vectors import is_zero_vector
from kbspark.session import shared_dir

RUN_ORDER = ("run_ts", "source_file")
PAYLOAD_FIELD = "Conteúdo"
METRIC = "cosine"


def read_runs(gold: DataFrame) -> DataFrame:
    """Every run row, duplicates kept, with ``n_dim`` = elements in ``embeddings``."""
    return gold.withColumn("n_dim", F.size("embeddings").cast("int"))


def union_runs(runs: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name; a column a run lacks is NULL there. No runs is an error."""
    if not runs:
        raise ValueError("union_runs needs at least one run")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), runs)


def latest_run_rows(gold: DataFrame, key: str = "custom_id") -> DataFrame:
    """One row per ``key``: the newest run's row (largest ``run_ts``, then smallest ``source_file``).

    Done as a ``min`` over a struct whose first field is ``-run_ts``: an algebraic aggregate with a
    map-side pre-aggregate, so a ticket repeated in every run never gathers in one task.
    """
    rest = [c for c in gold.columns if c not in (key, "run_ts", "source_file")]
    best = F.min(F.struct((-F.col("run_ts")).alias("neg_ts"), "source_file", "run_ts", *rest)).alias("b")
    return gold.groupBy(key).agg(best).select(key, "b.run_ts", "b.source_file", *[f"b.{c}" for c in rest])


def duplicate_passages(gold: DataFrame) -> DataFrame:
    """Passages held by two or more rows: counts of rows and distinct runs, first and last run."""
    return (
        gold.groupBy("texto")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("run_ts").alias("n_runs"),
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
        )
        .where(F.col("n_rows") >= 2)
    )


def vector_shape(df: DataFrame, vector_col: str = "embeddings") -> DataFrame:
    """``n, min_dim, max_dim, n_zero, ok`` in one pass. ``ok``: there are vectors, all of one size."""
    shape = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size(vector_col)).cast("int").alias("min_dim"),
        F.max(F.size(vector_col)).cast("int").alias("max_dim"),
        F.count_if(is_zero_vector(vector_col)).alias("n_zero"),
    )
    return shape.withColumn("ok", (F.col("n") > 0) & F.coalesce(F.col("min_dim") == F.col("max_dim"), F.lit(False)))


def assign_dense_ids(df: DataFrame, order: tuple[str, ...] = RUN_ORDER, id_col: str = "id") -> DataFrame:
    """Add ``id``: the row's 0-based position in ``order``, dense and independent of partitioning.

    Rows are range-partitioned and sorted on ``order``, then checkpointed to the shared folder so
    the per-partition counts and the numbering read one fixed copy. The offsets table has one row
    per partition (a bounded size), so it is broadcast. No single task sees all rows.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), on="_part").withColumn(
        id_col, F.col("_offset") + F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    )
    return numbered.drop("_part", "_mono", "_offset")


def collection_points(numbered: DataFrame) -> DataFrame:
    """``id, vector, payload``: the vector unchanged and the passage as the only payload field."""
    return numbered.select(
        F.col("id").cast("long").alias("id"),
        F.col("embeddings").alias("vector"),
        F.struct(F.col("texto").alias(PAYLOAD_FIELD)).alias("payload"),
    )


class CollectionValidationError(ValueError):
    """Raised when points have no rows or mixed vector sizes."""


def validate_vectors(df: DataFrame, vector_col: str = "embeddings") -> int:
    """The common vector size; raises :class:`CollectionValidationError` for no rows or mixed sizes."""
    shape = vector_shape(df, vector_col).first()
    if shape is None or shape["n"] == 0:
        raise CollectionValidationError("no points to load")
    if shape["min_dim"] != shape["max_dim"]:
        raise CollectionValidationError(f"mixed vector sizes: {shape['min_dim']}..{shape['max_dim']}")
    return int(shape["min_dim"])
