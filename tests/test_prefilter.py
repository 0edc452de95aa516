"""Joins that keep unmatched wide rows out of the shuffle, and the selections built on them."""

import pytest
from pyspark.sql import functions as F

from kbspark import reports
from kbspark.operators import prefilter as P
from kbspark.plans.articles import pending_texts
from kbspark.sources.ledger import typed_ledger
from kbspark.sources.tables import Tables


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_no_match_is_lost_and_few_others_stay(spark, n):
    rows = spark.range(20000).select(F.concat(F.lit("path/"), "id").alias("path"), "id").union(spark.sql("select null, -1L"))
    keys = spark.range(n).select(F.concat(F.lit("path/"), "id").alias("k")).union(spark.sql("select cast(null as string)"))
    kept = [r.id for r in P.likely_matches(rows, "path", keys).collect()]
    assert set(range(n)) <= set(kept) and len(kept) <= n + 200 and -1 not in kept
    assert P.likely_matches(rows, "path", keys, most_words=1).where(f"id < {n} and id >= 0").count() == n


def test_processed_contents_are_not_shuffled(spark, data_root, monkeypatch):
    """With no broadcast at all, only pending objects reach the exchange of the content side."""
    t = Tables(spark, str(data_root / "sf0.01"))
    want = {r.blob_path: r.text for r in pending_texts(t.text_objects, typed_ledger(t.ledger)).collect()}
    seen = []

    def watched(df, column, keys):
        found = likely(df, column, keys)
        seen.append({r[column] for r in found.select(column).collect()})
        return found

    likely = P.likely_matches
    monkeypatch.setattr(P, "likely_matches", watched)
    monkeypatch.setattr(P.join_few, "__defaults__", (0,))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pending = pending_texts(t.text_objects, typed_ledger(t.ledger))
        plan = pending._jdf.queryExecution().executedPlan().toString()
        assert {r.blob_path: r.text for r in pending.collect()} == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert want.keys() <= seen[0] and len(seen[0]) <= 1.02 * len(want) + 5 < t.text_objects.count()
    assert plan.index("Exchange hashpartitioning(blob_path") < plan.index("Filter", plan.index("Exchange")) and "Subquery" in plan


def test_unfetched_links_and_the_download_cap(spark, scratch_dir):
    # A made-up index: twelve links, one listed twice, one without an address; some are stored
    item = lambda href, text: f'<li class="Article"><a{href}>{text}</a></li>'
    links = [f"https://kb.example/a/{n}" for n in range(12)]
    html = "<ul>" + item("", "none") + "".join(item(f' href="{x}"', x[-1]) for x in [*links[:3], links[2], *links[3:]]) + "</ul>"
    path = lambda n: f"bronze/httpskbexamplea{n}/httpskbexamplea{n}.html"
    spark.createDataFrame([(1, "kb.example", "https://kb.example/", 200, html), (2, "kb.example", "https://kb.example/x", 503, html)], "page_id bigint, site string, url string, status int, html string").write.parquet(f"{scratch_dir}/index_pages.parquet")
    spark.createDataFrame([(path(0),), (path(1),), (path(11),), (path(3).upper(),)], "blob_path string").write.parquet(f"{scratch_dir}/bronze_objects.parquet")
    rows = lambda df: sorted((r.pos, r.link, r.bronze_path) for r in df.collect())
    listed = list(enumerate([0, 1, 2, 2, *range(3, 12)], start=1))
    want = [(pos, links[n], path(n)) for pos, n in listed if n not in (0, 1, 11)]
    assert rows(reports.unfetched_links(spark, scratch_dir)) == want
    # The cap counts the first ten links, stored ones included, before those are skipped.
    assert rows(reports.cap_downloads(spark, scratch_dir)) == [row for row in want if row[0] <= 10]
