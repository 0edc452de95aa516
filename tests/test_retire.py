"""Articles that left the index are removed from every store, and nothing else is."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kbspark import reports
from kbspark.operators.html import extract_catalog
from kbspark.plans.retire import retire_unlisted_articles
from kbspark.sinks.removals import mark_removed, without_removed
from kbspark.sources.ledger import typed_ledger
from kbspark.sources.tables import Tables

DAY = dt.datetime(2026, 1, 1)


def slug(text):
    return "".join(c for c in text if c.isalnum() or c in "-_")


def index_page(*links):
    return "".join(f'<li class="Article"><a href="{link}">x</a></li>' for link in links)


@pytest.fixture()
def stores(spark):
    """A made-up help centre of four sites: a.x lost an article, b.x failed, a.xy is longer than a.x, and c.x lists nothing."""
    page = "page_id bigint, site string, url string, status int, html string, fetched_at timestamp"
    pages = spark.createDataFrame(
        [
            (1, "a.x", "u1", 200, index_page("https://a.x/old", "https://a.x/kept"), DAY),
            (2, "a.x", "u1", 200, index_page("https://a.x/kept"), DAY + dt.timedelta(1)),
            (3, "b.x", "u2", 200, index_page("https://b.x/one"), DAY),
            (4, "b.x", "u3", 503, "busy", DAY),
            (5, "a.xy", "u4", 503, None, DAY),
            (6, "c.x", "u5", 200, "", DAY),
        ],
        page,
    )
    stems = ["httpsaxold", "httpsaxkept", "httpsbxtwo", "httpsaxyold", "httpscxold", "httpsaxshared", "elsewhere"]
    paths = [f"bronze/{s}/{s}.html" for s in stems] + ["bronze_old/httpsaxold.HTML", "bronze/httpsaxold/meta.json"]
    bronze = spark.createDataFrame([(p, DAY) for p in paths], "blob_path string, updated_at timestamp")
    texts = spark.createDataFrame(
        [(p, DAY) for p in ("silver/httpsaxold.txt", "silver/httpsaxkept.txt", "other/httpsaxshared.txt")], "blob_path string, updated_at timestamp"
    )
    names = ["httpsaxold.txt", "httpsaxold.txt", "httpsaxshared.txt", "httpsaxkept.txt", None]
    ledger = spark.createDataFrame([(n, None if i else DAY) for i, n in enumerate(names)], "file_name string, processed_at timestamp")
    return pages, bronze, texts, ledger


def test_only_unlisted_articles_of_checked_sites_go(spark, stores, scratch_dir):
    run = lambda n: {tuple(r) for r in retire_unlisted_articles(*stores, f"{scratch_dir}/removed", f"{scratch_dir}/staged{n}").collect()}
    assert run(1) == {("silver/httpsaxold.txt", "a.x", 2, True, 2), ("silver/httpsaxshared.txt", "a.x", 1, False, 0)}
    _, bronze, texts, ledger = stores
    left = lambda rows, name, key: {r[key] for r in without_removed(rows, f"{scratch_dir}/removed/{name}", key).collect()}
    assert left(texts, "silver", "blob_path") == {"silver/httpsaxkept.txt", "other/httpsaxshared.txt"}
    assert left(texts, "warehouse", "blob_path") == left(texts, "silver", "blob_path")
    assert left(ledger, "ledger", "file_name") == {"httpsaxshared.txt", "httpsaxkept.txt", None}
    assert {p for p in left(bronze, "bronze", "blob_path") if "axold" in p or "shared" in p} == {"bronze/httpsaxold/meta.json"}
    assert run(2) == set()


def test_a_key_written_after_its_removal_is_back(spark, scratch_dir):
    rows = spark.sql("select 'a' k, timestamp('2026-01-01') t union all select 'b', null union all select null, null union all select 'a', timestamp('2999-01-01')")
    assert without_removed(rows, f"{scratch_dir}/none", "k").count() == 4
    mark_removed(rows.select("k"), f"{scratch_dir}/marks", "1")
    assert {(r.k, r.t and r.t.year) for r in without_removed(rows, f"{scratch_dir}/marks", "k", F.col("t")).collect()} == {("a", 2999), (None, None)}


def test_removed_articles_match_a_plain_search(spark, data_root, scratch_dir):
    t = Tables(spark, str(data_root / "sf0.01"))
    # Made up for the test: articles with an odd number have moved to a new address.
    index = t.index_pages.withColumn("html", F.regexp_replace("html", r"(/article/\d*[13579])(?!\d)", "$1-moved"))
    latest = {}
    for p in index.drop("html").orderBy("fetched_at", "page_id").collect():
        latest[p.url] = p
    counted = {p.page_id: p for p in latest.values()}
    links = [(r.page_id, r.link) for r in extract_catalog(index.where("status = 200")).collect() if r.link is not None and r.page_id in counted]
    listed, listing = {slug(link) for _, link in links}, {counted[page].site for page, _ in links}
    failed = {p.site for p in latest.values() if p.status != 200}
    sites = sorted({p.site for p in latest.values()}, key=lambda s: len(slug("https://" + s)))
    pages, texts = {}, {r.blob_path for r in t.text_objects.select("blob_path").collect()}
    for r in t.bronze_objects.select("blob_path").collect():
        if r.blob_path.startswith("bronze") and r.blob_path.lower().endswith(".html"):
            stem = r.blob_path[:-5].split("/")[-1]
            pages[stem] = pages.get(stem, 0) + 1
    ledger = [r.file_name for r in t.ledger.select("file_name").collect()]
    want = set()
    for stem, n in pages.items():
        owners = [s for s in sites if stem.startswith(slug("https://" + s))]
        if owners and owners[-1] in listing - failed and stem not in listed:
            path = f"silver/{stem}.txt"
            shared = any(p.split("/")[-1] == f"{stem}.txt" for p in texts - {path})
            want.add((path, owners[-1], n, path in texts, 0 if shared else ledger.count(f"{stem}.txt")))
    got = retire_unlisted_articles(index, t.bronze_objects, t.text_objects, typed_ledger(t.ledger), f"{scratch_dir}/removed", f"{scratch_dir}/staged")
    assert {tuple(r) for r in got.collect()} == want and want


def test_report_gives_its_columns(spark, data_root):
    got = reports.retire_unlisted_articles(spark, str(data_root / "sf0.001"))
    assert dict(got.dtypes) == {"silver_path": "string", "site": "string", "n_pages": "bigint", "has_text": "boolean", "n_ledger": "bigint"}
