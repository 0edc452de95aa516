"""Article jobs beyond the daily one: the whole flow at once, and renewing what changed since."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.operators import enrich as E
from kbspark.operators import skip as S
from kbspark.operators.html import extract_article_text, extract_catalog
from kbspark.operators.prefilter import join_few
from kbspark.plans.articles import Fetcher, bronze_to_silver, crawl_to_bronze, dated_warehouse_rows, silver_to_warehouse, spread, warehouse_rows
from kbspark.sinks.files import exists
from kbspark.sinks.writers import append_ledger, with_replacements, write_partition
from kbspark.sources.objects import list_objects, read_texts

SILVER_PREFIX = "silver/"


def new_run_id() -> str:
    """A run id that sorts by time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _catalog_pages(index_pages: DataFrame) -> DataFrame:
    """The first catalog item, in page order, of each bronze path."""
    items = S.catalog_paths(extract_catalog(spread(index_pages.where(F.col("status") == 200).select("page_id", "html"))))
    ordered = items.select("bronze_path", F.struct("page_id", "pos").alias("place"), "link", "main_cat", "sub_cat", "title")
    return S.first_per_key(ordered, "bronze_path", "place").drop("place")


def _with_written(base: DataFrame, target: str) -> DataFrame:
    spark = base.sparkSession
    return base.unionByName(spark.read.parquet(target).select(*base.columns)) if exists(spark, target) else base


def crawl_to_warehouse(
    index_pages: DataFrame, fetcher: Fetcher, bronze: DataFrame, silver: DataFrame, ledger: DataFrame, replies: DataFrame, work: str
) -> DataFrame:
    """Crawl, convert and enrich in one run; returns the enriched articles with their catalog data.

    ``bronze`` (``blob_path, html``), ``silver`` (``blob_path, content``) and ``ledger`` are what exists. New
    pages, texts, warehouse and ledger rows go to folders below ``work``, where a later run finds them too.
    Failed index pages are listed in ``crawled-failed-index`` there, and failed links in ``crawled``.
    """
    spark = index_pages.sparkSession
    crawl_to_bronze(index_pages, fetcher, _with_written(bronze.select("blob_path"), f"{work}/bronze"), f"{work}/bronze", f"{work}/crawled")
    pages = _with_written(bronze.select("blob_path", "html"), f"{work}/bronze")
    bronze_to_silver(pages, silver.select("blob_path"), f"{work}/silver", f"{work}/converted")
    new_texts = spark.read.parquet(f"{work}/silver").select("blob_path", F.encode("text", "UTF-8").alias("content"))
    _, staged = silver_to_warehouse(
        silver.select("blob_path", "content").unionByName(new_texts), replies, f"{work}/warehouse", f"{work}/ledger", f"{work}/staging",
        base_ledger=ledger, prefix=SILVER_PREFIX,
    )
    sources = S.first_per_key(S.page_candidates(pages.select("blob_path")), "silver_path", "blob_path")
    catalog = sources.withColumnRenamed("blob_path", "bronze_path").join(_catalog_pages(index_pages), on="bronze_path")
    articles = warehouse_rows(staged).join(staged.select("blob_path", "embedding"), on="blob_path").withColumnRenamed("blob_path", "silver_path")
    return articles.join(catalog, on="silver_path", how="left").select(
        "silver_path", "file_name", "link", "main_cat", "sub_cat", "title", "classification", "embedding", "text_preview"
    )


def refresh_stored_pages(
    index_pages: DataFrame, fetcher: Fetcher, bronze: DataFrame, silver: DataFrame, bronze_changes: str, silver_changes: str, staging_dir: str
) -> DataFrame:
    """Fetch stored articles again; where the article text changed, replace the page and its silver text.

    Replacements go to ``bronze_changes`` (``blob_path, html``) and ``silver_changes`` (``blob_path, content``),
    which :func:`kbspark.sinks.writers.with_replacements` merges into the stores. Returns each page's
    ``bronze_path, link, outcome, text``; failed pages stay as they are.
    """
    spark = index_pages.sparkSession
    stored = with_replacements(bronze.select("blob_path", "html"), bronze_changes).select(
        F.col("blob_path").alias("bronze_path"), F.col("html").alias("stored_html")
    )
    wanted = _catalog_pages(index_pages).select("bronze_path", "link").join(stored.select("bronze_path"), on="bronze_path", how="left_semi")
    fetched = wanted.join(fetcher(wanted.select("link")).select("link", "ok", "html"), on="link", how="left").join(stored, on="bronze_path")
    old = extract_article_text(spread(fetched), "stored_html").withColumnRenamed("text", "old_text").drop("stored_html")
    compared = extract_article_text(old, "html")
    ok = F.coalesce("ok", F.lit(False))
    outcome = F.when(~ok, "failed").when(F.col("text") == F.col("old_text"), "unchanged").otherwise("changed")
    compared.select("bronze_path", "link", outcome.alias("outcome"), F.when(ok, F.col("text")).alias("text"), "html").write.mode(
        "overwrite"
    ).parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    changed = staged.where(F.col("outcome") == "changed").withColumnRenamed("bronze_path", "blob_path")
    run_id = new_run_id()
    picked = S.first_per_key(S.page_candidates(bronze.select("blob_path")), "silver_path", "blob_path")
    texts = changed.join(picked, on="blob_path").join(S.keys_present(silver, "blob_path", "silver_path"), on="silver_path", how="left_semi")
    # Texts first: after a stop between the writes, the pages still differ and the next run repeats both.
    write_partition(texts.select(F.col("silver_path").alias("blob_path"), F.encode("text", "UTF-8").alias("content")), silver_changes, "run_id", run_id)
    write_partition(changed.select("blob_path", "html"), bronze_changes, "run_id", run_id)
    return staged.select("bronze_path", "link", "outcome", "text")


def reenrich_changed_texts(
    objects: DataFrame, ledger: DataFrame, replies: DataFrame, warehouse_target: str, ledger_target: str, staging_dir: str
) -> DataFrame:
    """Classify and embed texts again that changed after the ledger's last time for their name.

    New results become a run of the warehouse, where :func:`kbspark.sinks.writers.newest_rows` gives the
    valid row of each object by ``processed_at``. Objects with a failed model call are held: nothing is written for them, nor
    for their file name in the ledger, so the next run tries again. ``ledger`` holds typed rows.
    """
    spark = objects.sparkSession
    last = ledger.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(F.max("processed_at").alias("last_processed_at"))
    listed = list_objects(objects.select("blob_path", "updated_at"), keep=("updated_at",))
    changed = listed.join(last, on="file_name").where(F.col("updated_at") > F.col("last_processed_at")).drop("updated_at")
    texts = read_texts(join_few(objects.select("blob_path", "content"), changed, "blob_path")).drop("content", "n_chars")
    failed = F.col("classify_error") | F.col("embed_error")
    E.enrich_documents(texts, replies).withColumn("held", failed).withColumn("processed_at", F.date_trunc("millisecond", F.current_timestamp())).write.mode(
        "overwrite"
    ).parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    run_id = new_run_id()
    write_partition(dated_warehouse_rows(staged.where(~F.col("held"))), warehouse_target, "run_id", run_id)
    names = staged.groupBy("file_name").agg(
        F.bool_or("held").alias("held"), F.min_by("classification", "blob_path").alias("classification"), F.max("processed_at").alias("processed_at")
    )
    append_ledger(names.where(~F.col("held")).drop("held"), ledger_target, run_id)
    kept = lambda name: F.when(~F.col("held"), F.col(name)).alias(name)
    return staged.select(
        "blob_path", "file_name", "last_processed_at", F.when(F.col("held"), "held").otherwise("replaced").alias("outcome"),
        kept("classification"), kept("embedding"),
    )
