"""How far the articles of each help-centre category have come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.functions.text import silver_path
from kbspark.operators.skip import catalog_paths, keys_present
from kbspark.sources.ledger import processed_names

CATEGORY = ("site", "main_cat", "sub_cat")


def catalog_coverage(items: DataFrame, bronze: DataFrame, silver: DataFrame, ledger: DataFrame) -> DataFrame:
    """Different links of each category, and how many of them are stored, converted and processed.

    ``items`` are catalog items with their ``site``. Each step counts only links that passed the one before.
    NULL categories form groups of their own.
    """
    links = catalog_paths(items).select(*CATEGORY, "link", "bronze_path").distinct()
    steps = links.withColumn("silver_path", silver_path("bronze_path")).withColumn(
        "file_name", F.expr("substring(silver_path, length('silver/') + 1)")
    )
    for key, done, flag in (
        ("bronze_path", keys_present(bronze, "blob_path", "bronze_path"), "stored"),
        ("silver_path", keys_present(silver, "blob_path", "silver_path"), "converted"),
        ("file_name", processed_names(ledger), "processed"),
    ):
        steps = steps.join(done.withColumn(flag, F.lit(True)), on=key, how="left")
    stored = F.col("stored").isNotNull()
    converted = stored & F.col("converted").isNotNull()
    return steps.groupBy(*CATEGORY).agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_if(stored).alias("n_stored"),
        F.count_if(converted).alias("n_converted"),
        F.count_if(converted & F.col("processed").isNotNull()).alias("n_processed"),
    )
