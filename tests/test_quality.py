"""Data-quality reports on made-up ledger rows and replies."""

from pyspark.sql import functions as F

from kbspark.operators.quality import ledger_anomalies, model_reply_health


def test_ledger_anomalies(spark):
    t = "2026-03-04T10:11:12.345-03:00"
    ledger = spark.createDataFrame(
        [("a.txt", "sistema", t), ("a.txt", "sistema", t), ("A.TXT", "sistema", t), ("a.txt ", "sistema", t),
         (None, "sistema", t), ("gone.txt", "sistema", t), ("b.txt", "sistema", "ontem"), ("b.txt", "sistema", "")],
        "file_name string, classification string, processed_at string",
    )
    listing = spark.createDataFrame([("a.txt", "kb/a.txt"), ("b.txt", "kb/b.txt")], "file_name string, blob_path string")
    got = {(r.file_name, r.processed_at): sorted(r.issues) for r in ledger_anomalies(ledger, listing).collect()}
    assert got == {
        ("a.txt", t): ["duplicate"],
        ("A.TXT", t): ["name_variant"],
        ("a.txt ", t): ["name_variant"],
        (None, t): ["null_name"],
        ("gone.txt", t): ["unknown_name"],
        ("b.txt", "ontem"): ["bad_time"],
        ("b.txt", ""): ["missing_time"],
    }


def test_model_reply_health(spark):
    rows = [
        ("x", "classifier", 200, '{"candidates": [{"content": {"parts": [{"text": "sistema"}]}}]}'),
        ("x", "classifier", 200, '{"candidates": [{"content": {"parts": [{"text": "sistema"}]}}]}'),
        ("y", "classifier", 200, '{"candidates": []}'),
        ("z", "classifier", 500, None),
        ("x", "embedder", 200, '{"embedding": {"values": [1, 2]}}'),
        ("y", "embedder", 200, "{cut"),
    ]
    df = spark.createDataFrame(rows, "blob_path string, model string, http_status int, body string").withColumn(
        "replied_at", F.lit(None).cast("timestamp"))
    got = {(r.model, r.outcome): r.n_replies for r in model_reply_health(df, dim=2).collect()}
    assert got == {("classifier", "ok"): 1, ("classifier", "no_candidates"): 1, ("classifier", "http_error"): 1,
                   ("embedder", "ok"): 1, ("embedder", "not_json_object"): 1}
