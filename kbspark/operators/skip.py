"""Incremental selection: keep only the work not done yet, as equi anti-joins.

Each check is a ``left_anti`` join against the keys already done, so it runs distributed and scales
with the ledger. Keys are deduplicated (a partial aggregate before the shuffle) and NULL keys match
nothing. No side is broadcast by hint: both grow with the data, and the planner picks broadcast on
its own only under its size threshold. A hot key on the left (one file name shared by many objects)
is split by adaptive execution's skew-join handling, which supports anti-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.functions.text import bronze_path, has_prefix, has_suffix, silver_path, url_slug
from kbspark.sources.ledger import processed_names
from kbspark.sources.objects import PAGE_PREFIX, PAGE_SUFFIX


def keys_present(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` as a one-column frame named ``alias``."""
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias(alias)).distinct()


def unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose basename is in no ledger row, compared exactly (case-sensitive, untrimmed).

    All files sharing an unmatched name stay; NULL ledger names are ignored. A file whose name is in
    the ledger is skipped even if its content changed.
    """
    return files.join(processed_names(ledger), on="file_name", how="left_anti")


def catalog_paths(items: DataFrame) -> DataFrame:
    """Add ``slug`` and ``bronze_path`` to catalog items with a link."""
    return items.where(F.col("link").isNotNull()).withColumn("slug", url_slug("link")).withColumn(
        "bronze_path", bronze_path("slug")
    )


def unfetched_links(items: DataFrame, bronze: DataFrame) -> DataFrame:
    """Catalog items whose bronze object does not exist yet (exact path match). Repeats stay."""
    stored = keys_present(bronze, "blob_path", "bronze_path")
    return catalog_paths(items).join(stored, on="bronze_path", how="left_anti")


def page_candidates(bronze: DataFrame, prefix: str = PAGE_PREFIX, suffix: str = PAGE_SUFFIX) -> DataFrame:
    """Stored pages that convert to text: string prefix ``bronze``, ``.html`` in any case."""
    return bronze.where(has_prefix("blob_path", prefix) & has_suffix("blob_path", suffix)).withColumn(
        "silver_path", silver_path("blob_path")
    )


def unconverted_pages(bronze: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidate pages whose silver object is not among ``existing`` paths. Two candidates with one
    silver name both stay (see :func:`first_per_key` to pick one)."""
    done = keys_present(existing, "blob_path", "silver_path")
    return page_candidates(bronze).join(done, on="silver_path", how="left_anti")


def first_per_key(df: DataFrame, key: str, order: str, count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` (code point order for strings).

    A ``min`` over a struct is an algebraic aggregate, so each map task pre-aggregates before the
    shuffle and a hot key never gathers its rows in one place.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).cast("int").alias(count_as)] if count_as else [])
    out = df.groupBy(key).agg(*aggs)
    cols = [key, F.col(f"_best.{order}").alias(order)] + [F.col(f"_best.{c}").alias(c) for c in others]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)
