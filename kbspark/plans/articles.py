"""Article jobs: crawl the help centre into bronze, convert pages to text, enrich texts into the
warehouse and the ledger."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.functions.replies import vector_json
from kbspark.functions.text import PREVIEW_CHARS, is_blank, text_prefix
from kbspark.operators import enrich as E
from kbspark.operators import skip as S
from kbspark.operators.fetch import fetch_index
from kbspark.operators.html import extract_article_text, extract_catalog
from kbspark.operators.models import call_models
from kbspark.operators.prefilter import join_few
from kbspark.session import spread
from kbspark.sinks.files import exists, list_dirs, read_or_init_text, touch
from kbspark.sinks.writers import append_ledger, append_new_objects, write_partition
from kbspark.sources.ledger import read_ledger_csv, typed_ledger
from kbspark.sources.objects import ARTICLE_PREFIX, list_objects, read_texts

log = logging.getLogger(__name__)

Fetcher = Callable[[DataFrame], DataFrame]
Hook = Callable[[str], None]


# ---------------------------------------------------------------- crawl


def crawl_to_bronze(
    index_pages: DataFrame,
    fetcher: Fetcher,
    stored: DataFrame,
    bronze_target: str,
    staging_dir: str,
    cap: int = 0,
    cap_before_skip: bool = False,
) -> DataFrame:
    """Crawl index pages into a link catalog, fetch each article page not stored yet, store its HTML.

    ``stored`` lists existing bronze objects (``blob_path``). Index pages not answering 200 are
    written to ``staging_dir`` with the suffix ``-failed-index`` (``page_id, url``) and give no items. One row per new bronze path (the first item in page order wins),
    with the fetch outcome, failures included; ``stored`` is true iff a 200 came, and only those
    pages are written to ``bronze_target``, never replacing an existing object. ``cap`` limits the
    items considered (0 or less: no limit), after the skip, or before it with ``cap_before_skip``.
    """
    spark = index_pages.sparkSession
    fetched_index = fetch_index(index_pages)
    failures = f"{staging_dir.rstrip('/')}-failed-index"
    fetched_index.where(~F.col("ok")).select("page_id", "url").write.mode("overwrite").parquet(failures)
    log.info("index pages that did not answer 200 are listed in %s", failures)
    items = S.catalog_paths(extract_catalog(spread(fetched_index.where(F.col("ok")).select("page_id", "html"))))
    if cap > 0 and cap_before_skip:
        items = items.orderBy("page_id", "pos").limit(cap)
    done = S.keys_present(stored, "blob_path", "bronze_path")
    todo = items.join(done, on="bronze_path", how="left_anti")
    first = S.first_per_key(
        todo.select("bronze_path", F.struct("page_id", "pos").alias("_order"), "link", "main_cat", "sub_cat", "title"),
        "bronze_path",
        "_order",
    )
    if cap > 0 and not cap_before_skip:
        first = first.orderBy("_order").limit(cap)
    fetched = fetcher(first.select("link"))
    rows = first.join(fetched, on="link", how="left").select(
        "bronze_path",
        "link",
        "main_cat",
        "sub_cat",
        "title",
        F.col("attempts").cast("int"),
        F.col("status").cast("int"),
        F.coalesce(F.col("ok"), F.lit(False)).alias("stored"),
        "html",
    )
    rows.write.mode("overwrite").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    pages = staged.where("stored").select(
        F.col("bronze_path").alias("blob_path"),
        "html",
        F.octet_length("html").cast("long").alias("size"),
        F.current_timestamp().alias("updated_at"),
    )
    written = append_new_objects(pages, bronze_target)
    log.info("crawl stored %d new pages", written)
    return staged


# ---------------------------------------------------------------- convert


def bronze_to_silver(bronze: DataFrame, existing_silver: DataFrame, silver_target: str, staging_dir: str) -> DataFrame:
    """Convert stored pages to article text, once per silver name.

    Candidates are ``bronze*`` ``.html`` objects; per silver name the smallest path wins; names
    already among ``existing_silver`` paths (or written earlier to ``silver_target``) are skipped.
    Empty texts are written too. Returns ``silver_path, blob_path, text``.
    """
    spark = bronze.sparkSession
    existing = existing_silver.select("blob_path")
    if exists(spark, silver_target):
        existing = existing.unionByName(spark.read.parquet(silver_target).select("blob_path"))
    todo = S.unconverted_pages(bronze.select("blob_path"), existing)
    first = S.first_per_key(todo.select("silver_path", "blob_path"), "silver_path", "blob_path")
    pages = join_few(bronze.select("blob_path", "html"), first, "blob_path")
    converted = extract_article_text(spread(pages)).select("silver_path", "blob_path", "text")
    converted.write.mode("overwrite").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    objects = staged.select(
        F.col("silver_path").alias("blob_path"),
        "text",
        F.col("blob_path").alias("source_path"),
        F.current_timestamp().alias("updated_at"),
    )
    append_new_objects(objects, silver_target)
    return staged


# ---------------------------------------------------------------- enrich


STAGED = "staged"
RUN_DONE = "_RUN_DONE"


def pending_texts(objects: DataFrame, ledger: DataFrame, prefix: str = ARTICLE_PREFIX) -> DataFrame:
    """Listed text objects not in the ledger, with their text: ``blob_path, file_name, text``.

    The ledger check runs on the narrow listing; content is joined back by path only for pending
    objects, and the bytes of processed ones are never shuffled.
    """
    listing = list_objects(objects.select("blob_path"), prefix)
    pending = S.unprocessed_files(listing, ledger)
    with_content = join_few(objects.select("blob_path", "content"), pending, "blob_path")
    return read_texts(with_content).select("blob_path", "file_name", "text")


def stage_enrichment(
    objects: DataFrame,
    replies: DataFrame | None,
    ledger: DataFrame,
    staging_root: str,
    run_id: str,
    processed_at: dt.datetime,
    backends: tuple | None = None,
    prefix: str = ARTICLE_PREFIX,
) -> DataFrame:
    """Enrich pending texts once and write them under ``staging_root/staged/run_id=...``.

    Results come from recorded ``replies``, or from live ``backends`` (a classifier factory and
    an embedder factory, see :func:`kbspark.operators.models.call_models`).
    """
    spark = objects.sparkSession
    pending = pending_texts(objects, ledger, prefix)
    if backends is not None:
        enriched = call_models(spread(pending), *backends)
    else:
        enriched = E.enrich_documents(pending, replies)
    path = f"{staging_root}/{STAGED}/run_id={run_id}"
    enriched.withColumn("processed_at", F.lit(processed_at).cast("timestamp")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _export() -> list[Column]:
    return [
        F.col("blob_path"), F.col("file_name"), F.col("classification"),
        vector_json("embedding").alias("embedding_json"), text_prefix("text", PREVIEW_CHARS).alias("text_preview"),
    ]


def warehouse_rows(staged: DataFrame) -> DataFrame:
    """Export rows: name, path, label, vector as JSON and a 500-character preview (no full text)."""
    return staged.select(*_export())


def dated_warehouse_rows(staged: DataFrame) -> DataFrame:
    """Export rows as the warehouse stores them, with the time of their run."""
    return staged.select(*_export(), "processed_at")


def ledger_rows(staged: DataFrame) -> DataFrame:
    return staged.select("file_name", "classification", "processed_at")


def _retries_failed(spark: SparkSession, staging_root: str, run_id: str, retry_failed: bool) -> bool:
    """Whether a run holds failed rows back, as set when the run first started."""
    return read_or_init_text(spark, f"{staging_root}/settings/{run_id}.txt", str(retry_failed)) == str(True)


def _publish(spark: SparkSession, staging_root: str, run_id: str, warehouse_target: str, ledger_target: str,
             retry_failed: bool, hook: Hook | None, warehouse_format: str, warehouse_options: dict[str, str] | None) -> None:
    staged = spark.read.parquet(f"{staging_root}/{STAGED}/run_id={run_id}")
    if _retries_failed(spark, staging_root, run_id, retry_failed):
        staged = staged.where(~(F.col("classify_error") | F.col("embed_error")))
    if hook:
        hook("before_warehouse")
    write_partition(dated_warehouse_rows(staged), warehouse_target, "run_id", run_id, warehouse_format, warehouse_options)
    if hook:
        hook("before_ledger")
    append_ledger(ledger_rows(staged), ledger_target, run_id)
    touch(spark, f"{staging_root}/{STAGED}/run_id={run_id}/{RUN_DONE}")


def unfinished_runs(spark: SparkSession, staging_root: str) -> list[str]:
    """Runs that were staged whole but not published. A run whose staging failed is not among them; its
    texts are still pending."""
    runs = []
    for name in sorted(list_dirs(spark, f"{staging_root}/{STAGED}")):
        path = f"{staging_root}/{STAGED}/{name}"
        if name.startswith("run_id=") and exists(spark, f"{path}/_SUCCESS") and not exists(spark, f"{path}/{RUN_DONE}"):
            runs.append(name.split("=", 1)[1])
    return runs


def read_ledger_sources(spark: SparkSession, base_ledger: DataFrame | None, ledger_target: str) -> DataFrame:
    """All-string ledger rows: a base ledger (if any) plus every run appended at ``ledger_target``."""
    appended = read_ledger_csv(spark, ledger_target)
    return appended if base_ledger is None else base_ledger.select(*appended.columns).unionByName(appended)


def silver_to_warehouse(
    objects: DataFrame,
    replies: DataFrame,
    warehouse_target: str,
    ledger_target: str,
    staging_root: str,
    base_ledger: DataFrame | None = None,
    run_id: str | None = None,
    retry_failed: bool = False,
    hook: Hook | None = None,
    backends: tuple | None = None,
    warehouse_format: str = "parquet",
    warehouse_options: dict[str, str] | None = None,
    prefix: str = ARTICLE_PREFIX,
) -> tuple[str | None, DataFrame]:
    """Classify and embed texts under ``prefix`` not in the ledger, write the warehouse run, then append the ledger.

    A run that was staged but not finished (a stop before, during or after its warehouse write) is
    finished first, from its staged rows, without calling any model again. Then a new run starts
    against the grown ledger. The warehouse write replaces the run's partition, and the ledger
    append is idempotent per run id, so a restart leaves exactly one copy of each row. With
    ``retry_failed``, rows whose model call failed go to neither sink and stay pending. A given
    ``run_id`` that is already staged is finished (or left alone when done) instead of redone.
    Pass ``backends=(classifier_factory, embedder_factory)`` to call live models instead of
    replaying ``replies``. A run keeps the ``retry_failed`` it started with. The warehouse is written in
    ``warehouse_format`` with ``warehouse_options``; an error there leaves the ledger as it is.

    Returns ``(run_id, staged rows)``; ``run_id`` is None when nothing was pending.
    """
    spark = objects.sparkSession
    for rid in unfinished_runs(spark, staging_root):
        if rid != run_id:
            log.info("finishing staged run %s", rid)
            _publish(spark, staging_root, rid, warehouse_target, ledger_target, retry_failed, hook, warehouse_format, warehouse_options)
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    run_path = f"{staging_root}/{STAGED}/run_id={run_id}"
    if exists(spark, f"{run_path}/{RUN_DONE}"):
        staged = spark.read.parquet(run_path)
        return (run_id if staged.limit(1).count() else None), staged
    if exists(spark, f"{run_path}/_SUCCESS"):
        staged = spark.read.parquet(run_path)
    else:
        # Millisecond precision, the precision of the ledger's text form, so it reads back exactly.
        now = dt.datetime.now(dt.timezone.utc)
        processed_at = now.replace(microsecond=now.microsecond // 1000 * 1000)
        _retries_failed(spark, staging_root, run_id, retry_failed)
        ledger = typed_ledger(read_ledger_sources(spark, base_ledger, ledger_target))
        staged = stage_enrichment(objects, replies, ledger, staging_root, run_id, processed_at, backends, prefix)
    if staged.limit(1).count() == 0:
        log.info("nothing pending; no writes")
        touch(spark, f"{run_path}/{RUN_DONE}")
        return None, staged
    if hook:
        hook("staged")
    _publish(spark, staging_root, run_id, warehouse_target, ledger_target, retry_failed, hook, warehouse_format, warehouse_options)
    return run_id, staged


def run_outputs(staged: DataFrame) -> DataFrame:
    """The enrichment output of a run: ``blob_path, file_name, classification, embedding,
    embedding_json, text_preview``."""
    return staged.select(
        "blob_path",
        "file_name",
        "classification",
        "embedding",
        vector_json("embedding").alias("embedding_json"),
        text_prefix("text", PREVIEW_CHARS).alias("text_preview"),
    )


def stage_counts(found: DataFrame, staged: DataFrame, written: DataFrame) -> DataFrame:
    """``stage, n`` for found, done, pending, blank, failed and written, from three small counts."""
    spark = staged.sparkSession
    n_found = found.count()
    s = staged.agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(is_blank("text")).alias("blank"),
        F.count_if(F.col("classify_error") | F.col("embed_error")).alias("failed"),
    ).first()
    n_written = written.count()
    rows = [
        ("found", n_found),
        ("done", n_found - s["pending"]),
        ("pending", s["pending"]),
        ("blank", s["blank"]),
        ("failed", s["failed"]),
        ("written", n_written),
    ]
    for name, n in rows:
        log.info("enrichment %s: %d", name, n)
    return spark.createDataFrame(rows, "stage string, n bigint")
