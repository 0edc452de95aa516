"""Taking articles out of every store once the help centre no longer lists them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.functions.text import basename, url_slug
from kbspark.operators import skip as S
from kbspark.operators.html import extract_catalog
from kbspark.plans.articles import spread
from kbspark.plans.refresh import SILVER_PREFIX, new_run_id
from kbspark.session import new_work_dir
from kbspark.sinks.removals import mark_removed, without_removed


def _counted_pages(index_pages: DataFrame) -> DataFrame:
    """The latest fetch of each index address: ``page_id, site, ok``."""
    latest = index_pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "site", "status")).alias("page"))
    return latest.select("page.page_id", "page.site", F.coalesce(F.col("page.status") == 200, F.lit(False)).alias("ok"))


def _sites(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``site_slug, site, checked`` of each site. A site is checked if all its index pages came and list a link.

    Sites that share a slug can't be told apart by it, so they are checked only together.
    """
    listing = links.select("page_id").distinct().withColumn("lists", F.lit(True))
    sites = pages.join(listing, on="page_id", how="left").groupBy("site").agg(
        (F.bool_and("ok") & F.coalesce(F.bool_or("lists"), F.lit(False))).alias("checked")
    )
    slug = url_slug(F.concat(F.lit("https://"), "site"))
    return sites.dropna().groupBy(slug.alias("site_slug")).agg(F.min("site").alias("site"), F.bool_and("checked").alias("checked"))


def unlisted_articles(index_pages: DataFrame, bronze: DataFrame, texts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored articles of checked sites that no index page links to: ``silver_path, site, n_pages, has_text, n_ledger``.

    An article is a silver path with the stored pages that convert to it. It belongs to the site with the
    longest slug that its name starts with. A site with a failed index page, or without any link, loses nothing.
    ``n_ledger`` counts the ledger rows of its file name, unless another text object has that name too.
    """
    pages = _counted_pages(index_pages)
    html = index_pages.select("page_id", "html").join(pages.where("ok").select("page_id"), on="page_id", how="left_semi")
    found = extract_catalog(spread(html)).where(F.col("link").isNotNull()).select("page_id", url_slug("link").alias("stem"))
    path = new_work_dir(index_pages.sparkSession, "index-links")
    found.write.parquet(path)  # so that pages are parsed once
    links = index_pages.sparkSession.read.schema(found.schema).parquet(path)
    sites = _sites(pages, links)
    # Host names have at most 253 characters, which bounds the number of lengths
    lengths = [row.n for row in sites.select(F.length("site_slug").alias("n")).distinct().collect()]
    stem = F.expr(f"substring(silver_path, {len(SILVER_PREFIX) + 1}, length(silver_path) - {len(SILVER_PREFIX) + len('.txt')})")
    articles = S.page_candidates(bronze.select("blob_path")).groupBy("silver_path").agg(F.count("*").alias("n_pages")).withColumn("stem", stem)
    unlisted = articles.join(links.select("stem").distinct(), on="stem", how="left_anti")
    fronts = F.array(*(F.when(F.length("stem") >= n, F.substring("stem", 1, n)) for n in lengths)).cast("array<string>")
    owned = (
        unlisted.withColumn("site_slug", F.explode(fronts)).join(sites, on="site_slug")
        .groupBy("silver_path", "n_pages").agg(F.max(F.struct(F.length("site_slug").alias("n"), "site", "checked")).alias("owner"))
        .where("owner.checked").select("silver_path", "owner.site", "n_pages", basename("silver_path").alias("file_name"))
    )
    own = F.col("blob_path") == F.concat(F.lit(SILVER_PREFIX), "file_name")
    named = texts.select("blob_path", basename("blob_path").alias("file_name")).groupBy("file_name").agg(
        F.bool_or(own).alias("has_text"), F.bool_or(~own).alias("shared")
    )
    rows = ledger.groupBy("file_name").agg(F.count("*").alias("rows"))
    no = F.lit(False)
    return owned.join(named, on="file_name", how="left").join(rows, on="file_name", how="left").select(
        "silver_path", "site", "n_pages", F.coalesce("has_text", no).alias("has_text"),
        F.when(F.coalesce("shared", no), 0).otherwise(F.coalesce("rows", F.lit(0))).cast("bigint").alias("n_ledger"),
    )


def retire_unlisted_articles(
    index_pages: DataFrame, bronze: DataFrame, texts: DataFrame, ledger: DataFrame, removals: str, staging_dir: str
) -> DataFrame:
    """Remove the :func:`unlisted_articles` from all stores and return them.

    ``bronze`` and ``texts`` have ``blob_path, updated_at``; ``ledger`` holds typed rows. The removals are marks in the folders
    ``warehouse``, ``silver``, ``ledger`` and ``bronze`` below ``removals``, which readers apply with
    :func:`kbspark.sinks.removals.without_removed`. So does this job, and a second run finds nothing.
    """
    spark = index_pages.sparkSession
    bronze = without_removed(bronze, f"{removals}/bronze", "blob_path", F.col("updated_at"))
    texts = without_removed(texts, f"{removals}/silver", "blob_path", F.col("updated_at"))
    ledger = without_removed(ledger, f"{removals}/ledger", "file_name", F.col("processed_at"))
    unlisted_articles(index_pages, bronze, texts, ledger).write.mode("overwrite").parquet(staging_dir)
    gone, run_id = spark.read.parquet(staging_dir), new_run_id()
    paths = gone.select(F.col("silver_path").alias("blob_path"))
    mark_removed(paths, f"{removals}/warehouse", run_id)
    mark_removed(paths, f"{removals}/silver", run_id)
    mark_removed(gone.where("n_ledger > 0").select(basename("silver_path").alias("file_name")), f"{removals}/ledger", run_id)
    # Pages last: they are what a repeated run finds the articles by
    pages = S.page_candidates(bronze.select("blob_path")).join(gone.select("silver_path"), on="silver_path", how="left_semi")
    mark_removed(pages.select("blob_path"), f"{removals}/bronze", run_id)
    return gone
