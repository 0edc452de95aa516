"""Column helpers on small made-up rows, odd rows included."""

import json

from pyspark.sql import functions as F

from kbspark.functions import replies as R
from kbspark.functions import text as X


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_slug_and_paths(spark):
    links = [("https://kb.example/a/1/bem-vindo",), ("https://kb.example/ação_2?x=1#t",), ("///",), (None,)]
    got = one(spark, X.url_slug("link"), "link string", links)
    assert got == ["httpskbexamplea1bem-vindo", "httpskbexampleação_2x1t", "", None]
    assert one(spark, X.bronze_path(F.lit("s")), "x int", [(1,)]) == ["bronze/s/s.html"]
    paths = [("bronze/a/a.html",), ("bronze/x/y/B.HTML",), ("bronze/v1.2.html",)]
    assert one(spark, X.silver_path("p"), "p string", paths) == ["silver/a.txt", "silver/B.txt", "silver/v1.2.txt"]


def test_slug_is_idempotent(spark):
    rows = [("https://kb.example/ação_2?x=1#t",), ("a b/c-d_e",)]
    once = one(spark, X.url_slug("link"), "link string", rows)
    twice = one(spark, X.url_slug(X.url_slug("link")), "link string", rows)
    assert once == twice


def test_blank_and_decode(spark):
    # Made-up objects, including deliberately invalid UTF-8 bytes.
    rows = [(None,), (bytearray(b""),), (bytearray(b" \n\t"),), (bytearray(" ".encode()),),
            (bytearray("​".encode()),), (bytearray(b"\xff\xfe"),), (bytearray("﻿x\r\n".encode()),)]
    df = spark.createDataFrame(rows, "c binary").select(X.decode_utf8("c").alias("t"))
    out = df.select("t", X.is_blank("t").alias("b")).collect()
    assert [r.b for r in out] == [True, True, True, True, False, True, False]
    assert out[-1].t == "﻿x\r\n"


def test_prefix_counts_code_points(spark):
    text = "a" * 499 + "😀" + "b" * 600
    got = one(spark, X.text_prefix("t", 500), "t string", [(text,)])[0]
    assert len(got) == 500 and got.endswith("😀")


def test_labels(spark):
    def reply(t):
        return json.dumps({"candidates": [{"content": {"parts": [{"text": t}]}}]})

    rows = [
        (200, reply(" LEGISLAÇÃO\n")),
        (200, reply("sistema, não legislação")),
        (200, reply("Sistema.")),
        (200, reply("outro")),
        (200, json.dumps({"candidates": [{"content": {"parts": []}}]})),
        (200, json.dumps({"candidates": []})),
        (500, reply("legislacao")),
        (200, "{bad"),
        (200, None),
    ]
    df = spark.createDataFrame(rows, "s int, b string").select(R.parse_label("s", "b").alias("raw"))
    raw = [r.raw for r in df.collect()]
    assert raw == ["legislação", "sistema, não legislação", "sistema.", "outro", "", None, None, None, None]
    labels = [r[0] for r in df.select(R.normalize_label("raw")).collect()]
    assert labels == ["legislacao", "legislacao"] + ["sistema"] * 7


def test_embedding_parse_and_json_round_trip(spark):
    rows = [
        (200, '{"embedding": {"values": [0.5, -0.25]}}'),
        (200, '{"embedding": {"values": []}}'),
        (200, '{"other": 1}'),
        (429, '{"error": {"code": 429}}'),
    ]
    df = spark.createDataFrame(rows, "s int, b string").select(R.parse_embedding("s", "b").alias("v"))
    vecs = [r.v for r in df.collect()]
    assert vecs[0] == [0.5, -0.25]
    assert all(v == [0.0] * 768 for v in vecs[1:])
    js = df.select(R.vector_json("v").alias("j")).collect()
    assert json.loads(js[0].j) == [0.5, -0.25]


def test_unpack_fallbacks(spark):
    rows = [('{"classification": "legislacao", "embedding": [1, 2]}',), ('{"classification": "leg',), ("{}",), (None,)]
    df = spark.createDataFrame(rows, "p string").select(R.unpack_enrichment("p").alias("u"))
    out = [(r.u.classification, r.u.embedding) for r in df.collect()]
    assert out == [("legislacao", [1.0, 2.0]), ("sistema", []), ("sistema", []), ("sistema", [])]


def test_requests_are_valid_json(spark):
    df = spark.createDataFrame([("olá",)], "t string").select(
        R.classify_request("t").alias("c"), R.embed_request("t").alias("e")
    )
    row = df.first()
    c = json.loads(row.c)
    assert c["contents"][0]["parts"][0]["text"].endswith("\n\nTexto: olá")
    assert json.loads(row.e) == {"model": "models/text-embedding-004", "content": {"parts": [{"text": "olá"}]}}


def test_only_one_whole_json_object_counts(spark):
    # Deliberately malformed texts
    cases = {
        '{"a": 1}': True, ' {"a": {"b": [1]}}\n': True, "{}": True, '{"a": 1} junk': False, '{"a": 1}{"b": 2}': False, '{"a": 1},{"b": 2}': False,
        '{"a": 1}],[{"b": 2}': False, '{"a": 1},"b":{"c": 2}': False, "{'a': 1}": False, '{"a": 1, "a": 2}': False, "[1]": False, "1": False, "": False, None: False,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", R.is_json_object("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == cases
