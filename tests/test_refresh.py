"""The whole article flow, renewal of changed pages and texts, ticket fields and topics."""

import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kbspark import reports
from kbspark.operators.fetch import replay_fetch
from kbspark.operators.model_client import call_article_models, live_transport
from kbspark.operators.topics import vector_topics
from kbspark.plans import refresh
from kbspark.sinks.writers import EXACT_CSV_OPTIONS, newest_rows, with_replacements, write_partition
from kbspark.sources.ledger import read_ledger_csv, typed_ledger
from kbspark.sources.objects import read_texts
from kbspark.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "sf0.01")


def paths(df, column="blob_path"):
    return {row[0] for row in df.select(column).collect()}


def test_coverage_counts_links_that_passed_each_step(spark, root):
    t = Tables(spark, root)
    site = {r.page_id: r.site for r in t.index_pages.select("page_id", "site").collect()}
    stored, converted, done = paths(t.bronze_objects), paths(t.text_objects), paths(t.ledger, "file_name")
    slug = {r.link: r.bronze_path for r in reports.url_slug(spark, root).collect()}
    links = defaultdict(set)
    for item in reports.extract_catalog(spark, root).where("link is not null").collect():
        links[site[item.page_id], item.main_cat, item.sub_cat].add(item.link)
    want = set()
    for category, group in links.items():
        counts = [len(group), 0, 0, 0]
        for link in group:
            name = slug[link].rsplit("/", 1)[1][: -len(".html")] + ".txt"
            steps = [slug[link] in stored, "silver/" + name in converted, name in done]
            for k in range(3):
                counts[k + 1] += all(steps[: k + 1])
        want.add((*category, *counts))
    assert {tuple(r) for r in reports.catalog_coverage(spark, root).collect()} == want


def test_a_second_whole_run_finds_nothing_new(spark, root, scratch_dir):
    t = Tables(spark, root)
    run = lambda: refresh.crawl_to_warehouse(
        t.index_pages, lambda links: replay_fetch(links, t.fetch_attempts), t.bronze_objects, t.text_objects, t.ledger, t.model_replies, scratch_dir
    ).collect()
    first = run()
    assert len({r.silver_path for r in first}) == len(first) > 0
    crawled = spark.read.parquet(f"{scratch_dir}/crawled").where("stored").collect()
    by_link = {r.link: r for r in first if r.link}
    assert crawled and all(by_link[r.link].title == r.title for r in crawled if r.link in by_link)
    assert any(r.link in by_link for r in crawled)
    assert run() == []


def test_refreshed_pages_are_unchanged_the_next_time(spark, root, scratch_dir):
    t = Tables(spark, root)
    run = lambda n: {
        r.bronze_path: r
        for r in refresh.refresh_stored_pages(
            t.index_pages, lambda links: replay_fetch(links, t.fetch_attempts), t.bronze_objects, t.text_objects,
            f"{scratch_dir}/bronze", f"{scratch_dir}/silver", f"{scratch_dir}/staged-{n}",
        ).collect()
    }
    first, second = run(1), run(2)
    changed = {p for p, r in first.items() if r.outcome == "changed"}
    assert changed and first.keys() == second.keys()
    assert all(r.outcome == ("unchanged" if p in changed else first[p].outcome) for p, r in second.items())
    pages = with_replacements(t.bronze_objects.select("blob_path", "html"), f"{scratch_dir}/bronze")
    before = {r.blob_path: r.html for r in t.bronze_objects.select("blob_path", "html").collect()}
    after = {r.blob_path: r.html for r in pages.collect()}
    assert {p for p in before if before[p] != after[p]} == changed and before.keys() == after.keys()
    texts = lambda df: {r.blob_path: r.text for r in read_texts(df).collect()}
    silver = t.text_objects.select("blob_path", "content")
    old, new = texts(silver), texts(with_replacements(silver, f"{scratch_dir}/silver"))
    picked = {r.silver_path: r.blob_path for r in reports.first_per_key(spark, root).collect()}
    want = {path: first[page].text for path, page in picked.items() if path in old and page in changed}
    assert want and new == old | want


def test_changed_texts_are_enriched_again_and_failures_held(spark, scratch_dir):
    # Made-up objects: one changed since its ledger time, one not, one changed without replies, one new
    objects = spark.sql(
        """select blob_path, encode(text, 'UTF-8') content, timestamp(updated) updated_at from values
        ('knowledge_base/a.txt', 'changed', '2026-02-01'), ('knowledge_base/b.txt', 'same', '2026-01-01'),
        ('knowledge_base/c.txt', 'no reply', '2026-02-01'), ('knowledge_base/d.txt', 'new', '2026-02-01'),
        ('knowledge_base/e.txt', ' ', '2026-02-01') as t(blob_path, text, updated)"""
    )
    ledger = spark.sql(
        """select file_name, 'sistema' classification, timestamp(at) processed_at from values ('a.txt', '2025-12-01'),
        ('a.txt', '2026-01-15'), ('b.txt', '2026-01-15'), ('c.txt', '2026-01-15'), ('e.txt', '2026-01-15'), (null, '2026-01-15') as t(file_name, at)"""
    )
    answer = json.dumps({"candidates": [{"content": {"parts": [{"text": "legislacao"}]}}]})
    replies = spark.createDataFrame(
        [("knowledge_base/a.txt", "classifier", 200, answer), ("knowledge_base/a.txt", "embedder", 200, '{"embedding": {"values": [1.0, 2.0]}}')],
        "blob_path string, model string, http_status int, body string",
    ).withColumn("replied_at", F.current_timestamp())
    run = lambda known, n: {
        r.blob_path[-5]: (r.outcome, r.classification)
        for r in refresh.reenrich_changed_texts(
            objects, known, replies, f"{scratch_dir}/warehouse", f"{scratch_dir}/ledger", f"{scratch_dir}/staged-{n}"
        ).collect()
    }
    assert run(ledger, 1) == {"a": ("replaced", "legislacao"), "c": ("held", None), "e": ("replaced", "sistema")}
    grown = ledger.unionByName(typed_ledger(read_ledger_csv(spark, f"{scratch_dir}/ledger")))
    assert run(grown, 2) == {"c": ("held", None)}
    run(ledger, 3)
    rows = newest_rows(spark.read.parquet(f"{scratch_dir}/warehouse"), "blob_path", "processed_at").collect()
    assert sorted(r.file_name for r in rows) == ["a.txt", "e.txt"]


def test_one_failed_call_leaves_the_others(spark):
    def sender():
        def send(model, request):
            if "bad" in request:
                raise RuntimeError("no connection")
            text = "Legislação: legislacao"
            reply = {"candidates": [{"content": {"parts": [{"text": text}]}}]} if model == "classifier" else {"embedding": {"values": [0.5]}}
            return 200, json.dumps(reply)

        return send

    texts = spark.createDataFrame([("a", "good"), ("b", "bad"), ("c", " "), ("d", None), ("e", "fine")], "blob_path string, text string")
    got = {(r.blob_path, r.model): r for r in call_article_models(texts.coalesce(1), live_transport(sender)).collect()}
    assert {k for k, _ in got} == {"a", "b", "e"} and len(got) == 6
    assert {k for k, r in got.items() if r.failed} == {("b", "classifier"), ("b", "embedder")}
    assert got["a", "classifier"].classification == "legislacao" and got["a", "embedder"].embedding == [0.5]
    assert got["b", "classifier"].http_status is None and got["b", "classifier"].classification == "sistema"
    assert got["b", "embedder"].embedding == [0.0] * 768


def test_recorded_calls_agree_with_enrichment(spark, root):
    calls = {(r.blob_path, r.model): r for r in reports.call_article_models(spark, root).collect()}
    blank = {r.blob_path for r in reports.blank_text_defaults(spark, root).where("blank").collect()}
    rows = [r for r in reports.enrich_documents(spark, root).collect() if r.blob_path not in blank]
    assert len(calls) == 2 * len(rows)
    for r in rows:
        label, vector = calls[r.blob_path, "classifier"], calls[r.blob_path, "embedder"]
        assert (label.failed, label.classification, label.embedding) == (r.classify_error, r.classification, None)
        assert (vector.failed, vector.embedding, vector.classification) == (r.embed_error, r.embedding, None)


def test_gold_run_keeps_every_top_level_field(spark, root):
    accepted = paths(reports.ticket_text(spark, root).where("texto is not null"), "source_file")
    files = Tables(spark, root).ticket_results.select("file_name", "content").collect()
    want = {(f.file_name, k): v for f in files if f.file_name in accepted for k, v in json.loads(f.content).items() if k not in ("texto", "embeddings")}
    got = {(r.source_file, r.field): json.loads(r.value) for r in reports.ticket_run_fields(spark, root).collect()}
    assert got == want


def test_tickets_sit_in_the_topic_with_the_nearest_centre(spark, root):
    vectors = {r.custom_id: np.array(r.embeddings) for r in reports.latest_run_rows(spark, root).collect() if any(r.embeddings)}
    rows = reports.ticket_topics(spark, root).collect()
    assert {r.custom_id for r in rows} == set(vectors) and {r.topic for r in rows} == set(range(10))
    units = {k: v / np.linalg.norm(v) for k, v in vectors.items()}
    centres = np.array([np.mean([units[r.custom_id] for r in rows if r.topic == n], axis=0) for n in range(10)])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    for r in rows:
        cosines = centres @ units[r.custom_id]
        assert abs(cosines[r.topic] - r.score) < 1e-4
    assert sum((centres @ units[r.custom_id]).max() > r.score + 1e-4 for r in rows) <= 0.01 * len(rows)


def test_few_different_vectors_are_topics_of_their_own(spark):
    rows = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [0.0, 2.0]), ("z", [0.0, 0.0])], "name string, v array<float>")
    got = {r.name: r.topic for r in vector_topics(rows, "name", "v").collect()}
    assert got.keys() == {"a", "b", "c"} and got["a"] == got["b"] != got["c"]
    assert vector_topics(rows.limit(0), "name", "v").count() == 0


def test_few_directions_still_fill_all_topics(spark):
    rows = [(f"{x}{n}", [float(n), 0.0] if x == "a" else [0.0, float(n)]) for x in "ab" for n in (1, 2, 3, 5, 6, 7)] * 2
    got = defaultdict(set)
    for r in vector_topics(spark.createDataFrame(rows, "name string, v array<float>"), "name", "v").collect():
        got[r.topic].add(r.name)
    assert got.keys() == set(range(10)) and sum(map(len, got.values())) == 12
    assert all(len({name[0] for name in names}) == 1 for names in got.values())


def test_a_renewed_row_replaces_one_that_a_stream_wrote(spark, scratch_dir):
    rows = spark.sql("select 'a' blob_path, 'old' label, timestamp('2026-01-01') processed_at")
    write_partition(rows, scratch_dir, "run_id", "epoch-00000001")
    write_partition(rows.selectExpr("blob_path", "'new' label", "timestamp('2026-01-02') processed_at"), scratch_dir, "run_id", "20260102T000000")
    assert [r.label for r in newest_rows(spark.read.parquet(scratch_dir), "blob_path", "processed_at").collect()] == ["new"]


def test_both_warehouse_formats_hold_the_rows_written(spark, root):
    rows = reports.warehouse_formats(spark, root).collect()
    want = {tuple(r) for r in reports.warehouse_rows(spark, root).select("blob_path", "file_name", "classification", "embedding_json", "text_preview").collect()}
    assert want == {tuple(r)[1:] for r in rows if r.format == "parquet"} == {tuple(r)[1:] for r in rows if r.format == "csv"} and want


def test_csv_keeps_texts_that_look_like_null(spark, scratch_dir):
    rows = spark.createDataFrame([("\\N",), ("",), (None,), ("null",), ('"',), ("\ufeffa\r\n, ",)], "text string")
    path = write_partition(rows, scratch_dir, "run_id", "first", "csv", EXACT_CSV_OPTIONS)
    assert sorted(spark.read.schema("text string").options(**EXACT_CSV_OPTIONS).csv(path).collect(), key=str) == sorted(rows.collect(), key=str)
