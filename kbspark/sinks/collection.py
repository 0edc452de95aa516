"""A versioned vector collection on shared storage.

Points are written as a new immutable version folder; a one-row manifest entry
``(version, size, metric, points, model)`` is appended only after the version is complete. The
current collection is the newest manifest entry, so readers see the old version or the new one,
never a mix, and a failed validation changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.operators.runs import METRIC, validate_vectors
from kbspark.sinks.files import exists

MANIFEST = "manifest"
VERSIONS = "versions"


def _manifest(spark: SparkSession, target: str) -> DataFrame | None:
    path = f"{target.rstrip('/')}/{MANIFEST}"
    return spark.read.parquet(path) if exists(spark, path) else None


def current_record(spark: SparkSession, target: str) -> DataFrame:
    """The current collection's manifest row: ``version, size, metric, points`` (no rows if none)."""
    m = _manifest(spark, target)
    if m is None:
        return spark.createDataFrame([], "version bigint, size int, metric string, points bigint")
    latest = m.agg(F.max("version").alias("version"))
    return m.join(latest, on="version").select("version", "size", "metric", "points")


def current_points(spark: SparkSession, target: str) -> DataFrame | None:
    rec = current_record(spark, target).first()
    if rec is None:
        return None
    return spark.read.parquet(f"{target.rstrip('/')}/{VERSIONS}/version={rec['version']}")


def replace_collection(points: DataFrame, target: str, model: str | None = None) -> DataFrame:
    """Validate ``points`` (``id, vector, payload``), write them as a new version, then switch to it.

    Raises on no points or mixed vector sizes, leaving the current version untouched. Returns the
    new current record.
    """
    spark = points.sparkSession
    size = validate_vectors(points, "vector")
    prev = current_record(spark, target).first()
    version = 1 if prev is None else int(prev["version"]) + 1
    path = f"{target.rstrip('/')}/{VERSIONS}/version={version}"
    points.write.mode("overwrite").parquet(path)
    n = spark.read.parquet(path).count()
    entry = spark.createDataFrame(
        [(version, size, METRIC, n, model)], "version bigint, size int, metric string, points bigint, model string"
    ).withColumn("created_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/{MANIFEST}")
    return current_record(spark, target)


def upsert_points(points: DataFrame, target: str, model: str | None = None) -> DataFrame:
    """Add new ids and replace existing ids, then publish the result as a new version."""
    spark = points.sparkSession
    current = current_points(spark, target)
    merged = points if current is None else current.join(points.select("id"), on="id", how="left_anti").unionByName(points)
    return replace_collection(merged, target, model)
