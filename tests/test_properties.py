"""Properties: the blank rule equals Python's str.isspace, prefixes equal Python slicing, and
results do not depend on partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kbspark.compare import diff
from kbspark.functions.text import is_blank, strip_whitespace, text_prefix
from kbspark.operators.enrich import enrich_documents


def test_blank_matches_isspace_on_every_bmp_character(spark):
    chars = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(c,) for c in chars], "t string")
    got = {r.t: r.b for r in df.select("t", is_blank("t").alias("b")).collect()}
    wrong = [hex(ord(c)) for c in chars if got[c] != c.isspace()]
    assert wrong == []


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=30), min_size=1, max_size=20))
def test_prefix_and_strip_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", text_prefix("t", 7).alias("p"), strip_whitespace("t").alias("s")).collect()
    for r in rows:
        assert r.p == r.t[:7]
        assert r.s == r.t.strip()


def test_enrichment_does_not_depend_on_partitioning(spark, data_root):
    root = str(data_root / "sf0.01")
    texts = spark.read.parquet(f"{root}/text_objects.parquet").select(
        "blob_path", F.coalesce(F.try_validate_utf8(F.col("content").cast("string")), F.lit("")).alias("text")
    )
    replies = spark.read.parquet(f"{root}/model_replies.parquet")
    one = enrich_documents(texts.repartition(1), replies.repartition(1))
    many = enrich_documents(texts.repartition(7), replies.repartition(5))
    assert diff(one.collect(), many.collect(), one.columns) is None
