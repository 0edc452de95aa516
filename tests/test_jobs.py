"""End-to-end jobs on small made-up buckets written to a scratch folder."""

import functools
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from kbspark.operators.fetch import replay_fetch
from kbspark.plans import articles as A
from kbspark.sources.ledger import read_ledger, read_ledger_csv

EMB = json.dumps({"embedding": {"values": [0.5, -0.25]}})


def label(t):
    return json.dumps({"candidates": [{"content": {"parts": [{"text": t}]}}]})


def bucket(spark):
    # A made-up bucket and made-up model replies; d.txt holds deliberately invalid UTF-8.
    objects = [
        ("knowledge_base/x/a.txt", bytearray("lei e legislação".encode())),
        ("knowledge_base/y/a.txt", bytearray(b"outro texto")),
        ("knowledge_base/B.TXT", bytearray(b"sistema")),
        ("knowledge_base/empty.txt", bytearray(b"")),
        ("knowledge_base/c.md", bytearray(b"markdown")),
        ("knowledge_base_old/d.txt", bytearray(b"\xff\xfe")),
        ("arquivo/knowledge_base/e.txt", bytearray(b"fora")),
        ("knowledge_base/f.txt", bytearray(b"falha")),
    ]
    replies = [
        ("knowledge_base/x/a.txt", "classifier", 200, label(" LEGISLAÇÃO\n"), 1),
        ("knowledge_base/x/a.txt", "embedder", 200, EMB, 1),
        ("knowledge_base/y/a.txt", "classifier", 200, label("Sistema."), 1),
        ("knowledge_base/y/a.txt", "embedder", 200, EMB, 1),
        ("knowledge_base/B.TXT", "classifier", 200, label("sistema"), 1),
        ("knowledge_base/B.TXT", "embedder", 200, EMB, 1),
        ("knowledge_base/f.txt", "classifier", 503, None, 1),
        ("knowledge_base/f.txt", "embedder", 200, EMB, 1),
    ]
    o = spark.createDataFrame(objects, "blob_path string, content binary")
    r = spark.createDataFrame(replies, "blob_path string, model string, http_status int, body string, t int").select(
        "blob_path", "model", "http_status", "body", F.timestamp_seconds("t").alias("replied_at")
    )
    return o, r


def ledger(spark, names):
    return spark.createDataFrame([(n, "sistema", "2026-03-04T10:11:12.345-03:00") for n in names],
                                 "file_name string, classification string, processed_at string")


def run(spark, scratch, names, **kw):
    o, r = bucket(spark)
    return A.silver_to_warehouse(o, r, f"{scratch}/wh", f"{scratch}/ledger", f"{scratch}/staging",
                                 base_ledger=ledger(spark, names), **kw)


@pytest.mark.parametrize(
    "names, pending",
    [
        ([], {"x/a.txt", "y/a.txt", "B.TXT", "empty.txt", "d.txt", "f.txt"}),
        (["a.txt"], {"B.TXT", "empty.txt", "d.txt", "f.txt"}),
        (["b.txt", "A.TXT", "a.txt "], {"x/a.txt", "y/a.txt", "B.TXT", "empty.txt", "d.txt", "f.txt"}),
        (["a.txt", None], {"B.TXT", "empty.txt", "d.txt", "f.txt"}),
    ],
)
def test_pending_selection(spark, scratch_dir, names, pending):
    _, staged = run(spark, scratch_dir, names)
    got = {r.blob_path.split("knowledge_base", 1)[1].lstrip("_old").lstrip("/") for r in staged.collect()}
    assert got == pending


def test_run_results_and_second_run_adds_nothing(spark, scratch_dir):
    run_id, staged = run(spark, scratch_dir, [])
    rows = {r.blob_path: r for r in staged.collect()}
    assert rows["knowledge_base/x/a.txt"].classification == "legislacao"
    assert rows["knowledge_base/empty.txt"].embedding == [0.0] * 768
    assert rows["knowledge_base/empty.txt"].classify_error is False
    assert rows["knowledge_base_old/d.txt"].text == ""
    assert rows["knowledge_base/f.txt"].classify_error is True
    again, staged2 = run(spark, scratch_dir, [])
    assert again is None and staged2.count() == 0
    wh = spark.read.parquet(f"{scratch_dir}/wh")
    assert wh.count() == len(rows) and wh.select("blob_path").distinct().count() == len(rows)
    ledger_text = read_ledger_csv(spark, f"{scratch_dir}/ledger")
    assert ledger_text.count() == len(rows)
    assert ledger_text.where(~F.col("processed_at").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d\d:\d\d$")).count() == 0
    typed = {r.processed_at for r in read_ledger(spark, f"{scratch_dir}/ledger").collect()}
    assert typed == {next(iter(rows.values())).processed_at}
    preview = wh.where(F.col("blob_path") == "knowledge_base/x/a.txt").first()
    assert json.loads(preview.embedding_json) == [0.5, -0.25]


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_at", ["staged", "before_warehouse", "before_ledger"])
def test_resume_after_stop_leaves_one_copy(spark, scratch_dir, stop_at):
    def hook(step):
        if step == stop_at:
            raise Stop(step)

    with pytest.raises(Stop):
        run(spark, scratch_dir, [], hook=hook)
    if stop_at != "before_ledger":
        assert read_ledger_csv(spark, f"{scratch_dir}/ledger").count() == 0  # the ledger is untouched
    staged_runs = A.unfinished_runs(spark, f"{scratch_dir}/staging")
    assert len(staged_runs) == 1
    again, _ = run(spark, scratch_dir, [])
    assert again is None  # the staged run was finished; nothing else was pending
    wh = spark.read.parquet(f"{scratch_dir}/wh")
    assert wh.count() == 6 and wh.select("blob_path").distinct().count() == 6
    assert wh.select("run_id").distinct().first()[0] == staged_runs[0]
    assert read_ledger_csv(spark, f"{scratch_dir}/ledger").count() == 6


def test_retry_failed_holds_rows_out_of_both_sinks(spark, scratch_dir):
    run(spark, scratch_dir, [], retry_failed=True)
    wh = {r.blob_path for r in spark.read.parquet(f"{scratch_dir}/wh").collect()}
    assert "knowledge_base/f.txt" not in wh and len(wh) == 5
    names = {r.file_name for r in read_ledger_csv(spark, f"{scratch_dir}/ledger").collect()}
    assert "f.txt" not in names
    _, staged = run(spark, scratch_dir, [], retry_failed=True)
    assert {r.blob_path for r in staged.collect()} == {"knowledge_base/f.txt"}


def test_bronze_to_silver_once_per_name(spark, scratch_dir):
    page = '<article id="kb-article">t<div class="rating-box-form">x</div></article>'
    bronze = spark.createDataFrame(
        [("bronze/a/a.html", page), ("bronze_old/a.html", "<p>old</p>"), ("bronze/x/y/B.HTML", None),
         ("bronze/a.htm", page), ("bronze/done.html", page)],
        "blob_path string, html string",
    )
    existing = spark.createDataFrame([("silver/done.txt",)], "blob_path string")
    out = {r.silver_path: (r.blob_path, r.text) for r in
           A.bronze_to_silver(bronze, existing, f"{scratch_dir}/silver", f"{scratch_dir}/s1").collect()}
    assert out == {"silver/a.txt": ("bronze/a/a.html", "t"), "silver/B.txt": ("bronze/x/y/B.HTML", "")}
    again = A.bronze_to_silver(bronze, existing, f"{scratch_dir}/silver", f"{scratch_dir}/s2")
    assert again.count() == 0
    assert spark.read.parquet(f"{scratch_dir}/silver").count() == 2


def test_a_name_shared_by_many_objects_is_pending_or_done_as_one(spark):
    from kbspark.operators.skip import unprocessed_files

    files = spark.createDataFrame(
        [("conteudo.txt", f"kb/legado/{i}/conteudo.txt") for i in range(40)] + [(f"f{i}.txt", f"kb/f{i}.txt") for i in range(20)],
        "file_name string, blob_path string",
    )
    for names, left in ((["conteudo.txt", "f1.txt", None], 19), (["f2.txt"], 59), ([None], 60)):
        led = spark.createDataFrame([(n, "sistema", "") for n in names], "file_name string, classification string, processed_at string")
        assert unprocessed_files(files, led).count() == left


def test_every_failed_index_page_is_reported(spark, scratch_dir):
    pages = spark.createDataFrame([(i, f"u{i}", 503, "") for i in range(30)], "page_id long, url string, status int, html string")
    stored = spark.createDataFrame([], "blob_path string")
    no_answers = spark.createDataFrame([], "link string, attempt int, status int, body string")
    A.crawl_to_bronze(pages, lambda links: replay_fetch(links, no_answers), stored, f"{scratch_dir}/bronze", f"{scratch_dir}/s")
    assert spark.read.parquet(f"{scratch_dir}/s-failed-index").count() == 30


def test_enrichment_recovers_from_a_failed_staging(spark, scratch_dir):
    objects = spark.createDataFrame([("knowledge_base/a/x.txt", bytearray(b"texto"))], "blob_path string, content binary")

    def no_model():
        raise RuntimeError("the model does not load")

    targets = (f"{scratch_dir}/warehouse", f"{scratch_dir}/ledger", f"{scratch_dir}/staging")
    with pytest.raises(Exception, match="does not load"):
        A.silver_to_warehouse(objects, None, *targets, backends=(no_model, no_model))
    run_id, staged = A.silver_to_warehouse(objects, None, *targets, backends=(FailingOnOne, FailingOnOne))
    assert run_id and staged.count() == 1
    assert spark.read.parquet(targets[0]).count() == 1


def test_a_resumed_run_keeps_its_retry_setting(spark, scratch_dir):
    objects = spark.createDataFrame(
        [("knowledge_base/a/x.txt", bytearray(b"texto")), ("knowledge_base/a/y.txt", bytearray(b"bad"))], "blob_path string, content binary"
    )
    targets = (f"{scratch_dir}/warehouse", f"{scratch_dir}/ledger", f"{scratch_dir}/staging")

    def stop(stage):
        raise KeyboardInterrupt(stage)

    with pytest.raises(KeyboardInterrupt):
        A.silver_to_warehouse(objects, None, *targets, backends=(FailingOnOne, FailingOnOne), retry_failed=True, hook=stop, run_id="first")
    empty = objects.limit(0)
    A.silver_to_warehouse(empty, None, *targets, backends=(FailingOnOne, FailingOnOne))
    assert [r.file_name for r in spark.read.parquet(targets[0]).collect()] == ["x.txt"]


def test_ledger_names_survive_a_write_and_a_read(spark, scratch_dir):
    from kbspark.sinks.writers import append_ledger
    from kbspark.sources.ledger import read_ledger

    # File names made up to be hard to store in a CSV file
    names = [" lead.txt", "trail.txt ", "two\nlines.txt", 'quo"te.txt', "back\\slash.txt", "com,ma.txt", "cr\r\nlf.txt", '\\"both.txt']
    rows = spark.createDataFrame([(n, "sistema") for n in names], "file_name string, classification string")
    append_ledger(rows.selectExpr("*", "timestamp'2026-01-02 03:04:05' AS processed_at"), f"{scratch_dir}/ledger", "r1")
    assert sorted(r.file_name for r in read_ledger(spark, f"{scratch_dir}/ledger").collect()) == sorted(names)


def test_the_warehouse_format_is_the_callers_choice(spark, scratch_dir):
    from kbspark.sinks.writers import write_partition

    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    path = write_partition(rows, f"{scratch_dir}/w", "run_id", "r", "json", {"compression": "gzip"})
    assert spark.read.json(path).collect()[0].k == "a"


class FailingOnOne:
    """Made-up model client that fails on any call that holds the text ``bad``."""

    def classify(self, prompts):
        if any(p.endswith("bad") for p in prompts):
            raise ValueError("bad")
        return ["legislacao"] * len(prompts)

    def embed(self, texts):
        if "bad" in texts:
            raise ValueError("bad")
        return [[1.0] * 768 for _ in texts]


def test_one_failing_text_leaves_its_batch_unharmed(spark):
    from kbspark.operators.models import call_models

    texts = spark.createDataFrame([(t,) for t in ["a", "b", "bad", "c", " "]], "text string").coalesce(1)
    got = {r.text: (r.classification, r.classify_error, r.embed_error) for r in call_models(texts, FailingOnOne, FailingOnOne).collect()}
    assert got["bad"] == ("sistema", True, True)
    assert all(got[t] == ("legislacao", False, False) for t in "abc") and got[" "] == ("sistema", False, False)


class LoggingClassifier:
    """Made-up classifier that records every text it is sent in a log file."""

    def __init__(self, log_dir):
        self.path = f"{log_dir}/classifier-{os.getpid()}-{uuid.uuid4().hex}.log"

    def classify(self, prompts):
        with open(self.path, "a", encoding="utf-8") as f:
            for p in prompts:
                f.write(p.split("Texto: ", 1)[1].replace("\n", " ") + "\n")
        return ["legislacao" if "legisla" in p else "sistema" for p in prompts]


class LoggingEmbedder:
    """Made-up embedder that records every text it is sent in a log file."""

    def __init__(self, log_dir):
        self.path = f"{log_dir}/embedder-{os.getpid()}-{uuid.uuid4().hex}.log"

    def embed(self, texts):
        with open(self.path, "a", encoding="utf-8") as f:
            for t in texts:
                f.write(t.replace("\n", " ") + "\n")
        return [[1.0, float(len(t))] for t in texts]


def test_live_backends_see_each_text_once(spark, scratch_dir):
    logs = f"{scratch_dir}/calls"
    os.makedirs(logs)
    o, _ = bucket(spark)
    backends = (functools.partial(LoggingClassifier, logs), functools.partial(LoggingEmbedder, logs))
    run_id, staged = A.silver_to_warehouse(o, None, f"{scratch_dir}/wh", f"{scratch_dir}/ledger", f"{scratch_dir}/st",
                                           base_ledger=ledger(spark, []), backends=backends)
    calls = {"classifier": [], "embedder": []}
    for name in os.listdir(logs):
        with open(f"{logs}/{name}", encoding="utf-8") as f:
            calls[name.split("-")[0]].extend(f.read().splitlines())
    non_blank = ["lei e legislação", "outro texto", "sistema", "falha"]
    assert sorted(calls["classifier"]) == sorted(non_blank)
    assert sorted(calls["embedder"]) == sorted(non_blank)
    rows = {r.blob_path: r for r in staged.collect()}
    assert rows["knowledge_base/x/a.txt"].classification == "legislacao"
    assert rows["knowledge_base/empty.txt"].embedding == [0.0] * 768
    assert spark.read.parquet(f"{scratch_dir}/wh").count() == 6


def test_bronze_to_silver_matches_python_version_on_tables(spark, data_root):
    from kbspark import reports
    from kbspark.operators.html import article_text

    for scale in ["sf0.01", "odd"]:
        root = str(data_root / scale)
        bronze = {r.blob_path: r.html for r in spark.read.parquet(f"{root}/bronze_objects.parquet").collect()}
        existing = {r.blob_path for r in spark.read.parquet(f"{root}/text_objects.parquet").select("blob_path").collect()}
        want = {}
        for path in sorted(bronze):
            if not (path.startswith("bronze") and path.lower().endswith(".html")):
                continue
            silver = "silver/" + path[:-5].split("/")[-1] + ".txt"
            if silver in existing or silver in want:
                continue
            want[silver] = (path, article_text(bronze[path]))
        got = {r.silver_path: (r.blob_path, r.text) for r in reports.bronze_to_silver(spark, root).collect()}
        assert got == want, scale
