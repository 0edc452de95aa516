"""Object listings and whole-object text reads.

A listing is any DataFrame with a ``blob_path`` column (an object-store inventory table, or
:func:`list_files` over a real folder). Content is read only for rows that survive the
prefix, suffix and ledger filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.functions.text import basename, decode_utf8, has_prefix, has_suffix

ARTICLE_PREFIX = "knowledge_base"
TEXT_SUFFIX = ".txt"
PAGE_PREFIX = "bronze"
PAGE_SUFFIX = ".html"
TICKET_SUFFIX = ".json"


def list_objects(
    listing: DataFrame,
    prefix: str = ARTICLE_PREFIX,
    suffix: str = TEXT_SUFFIX,
    ignore_case: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``file_name, blob_path`` and the columns ``keep`` of objects under a plain string prefix with the given suffix.

    The prefix is a string prefix (``knowledge_base`` also matches ``knowledge_base_old/``).
    Content plays no part, so empty and unreadable objects are listed. An empty listing is not an
    error. Both filters are pushed into the scan as ``StartsWith``/``EndsWith`` where possible.
    """
    return listing.where(has_prefix("blob_path", prefix) & has_suffix("blob_path", suffix, ignore_case)).select(
        basename("blob_path").alias("file_name"), "blob_path", *keep
    )


def read_texts(objects: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``text`` (whole object as UTF-8, unreadable or invalid bytes as ``''``) and ``n_chars``.

    Nothing is stripped: a BOM stays as U+FEFF and CR LF stays.
    """
    return objects.withColumn("text", decode_utf8(content_col)).withColumn("n_chars", F.length("text"))


def _relative(path_col: str, root: str):
    """Object key of a listed file: its path below ``root`` (scheme and root stripped)."""
    base = root.rstrip("/").split("://", 1)[-1].lstrip("/")
    return F.regexp_extract(F.col(path_col), "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + _regex_quote(base) + "/(.*)$", 1)


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Recursive listing of a real folder as ``blob_path, size, updated_at``; no bytes are read.

    Paths are made relative to ``root`` so they compare with object keys. Spark's file sources skip
    names starting with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", "length", "modificationTime")
    return files.select(
        _relative("path", root).alias("blob_path"), F.col("length").alias("size"),
        F.col("modificationTime").alias("updated_at"),
    )


def read_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Like :func:`list_files`, with the bytes as ``content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        _relative("path", root).alias("blob_path"), "content", F.col("length").alias("size"),
        F.col("modificationTime").alias("updated_at"),
    )


def read_ticket_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file directly in ``folder``: ``file_name, content`` (the whole file as text)."""
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("_encoded"), F.col("value").alias("content")
    )
    return files.select(F.expr("url_decode(_encoded)").alias("file_name"), "content")


def read_run_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every run written under ``folder`` (``run_ts=...`` partitions), columns merged by name."""
    return spark.read.option("mergeSchema", "true").parquet(folder).withColumn("run_ts", F.col("run_ts").cast("long"))


def _regex_quote(s: str) -> str:
    return "\\Q" + s + "\\E"
