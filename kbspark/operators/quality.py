"""Data-quality reports over the ledger and the recorded model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.functions.replies import FALLBACK_DIM, is_json_object
from kbspark.functions.text import strip_whitespace
from kbspark.operators.enrich import CLASSIFIER, EMBEDDER
from kbspark.sources.ledger import PROCESSED_AT_FORMAT



def ledger_anomalies(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct ledger rows that cannot do their job, with ``n_copies`` and the list of ``issues``.

    Issues: ``null_name``; ``name_variant`` (no listed object has the name, but one matches it
    ignoring case and outer white space); ``unknown_name`` (no listed object matches at all, for
    example a removed file); ``missing_time`` / ``bad_time`` (processed_at empty or unparsable);
    ``duplicate`` (the identical row occurs more than once). Rows are deduplicated first (a
    map-side pre-aggregate), and the name checks join against distinct listed names only.
    """
    rows = ledger.groupBy("file_name", "classification", "processed_at").agg(F.count(F.lit(1)).alias("n_copies"))
    names = listing.select("file_name").distinct()
    exact = names.withColumn("_exact", F.lit(True))
    near = names.select(F.lower(strip_whitespace("file_name")).alias("_norm")).distinct().withColumn("_near", F.lit(True))
    checked = rows.join(exact, on="file_name", how="left").join(
        near, on=F.lower(strip_whitespace(rows["file_name"])) == near["_norm"], how="left"
    )
    named = F.col("file_name").isNotNull()
    time_text = F.col("processed_at")
    issues = F.array(
        F.when(~named, F.lit("null_name")),
        F.when(named & F.col("_exact").isNull() & F.col("_near").isNotNull(), F.lit("name_variant")),
        F.when(named & F.col("_exact").isNull() & F.col("_near").isNull(), F.lit("unknown_name")),
        F.when(time_text.isNull() | (F.trim(time_text) == ""), F.lit("missing_time")),
        F.when(
            (F.trim(time_text) != "") & F.try_to_timestamp(time_text, F.lit(PROCESSED_AT_FORMAT)).isNull(),
            F.lit("bad_time"),
        ),
        F.when(F.col("n_copies") > 1, F.lit("duplicate")),
    )
    out = checked.select("file_name", "classification", "processed_at", "n_copies", F.filter(issues, lambda x: x.isNotNull()).alias("issues"))
    return out.where(F.size("issues") > 0)


def model_reply_health(replies: DataFrame, dim: int = FALLBACK_DIM) -> DataFrame:
    """``model, outcome, n_replies, n_objects`` over distinct recorded replies.

    Outcomes: ``http_error``, ``not_json_object``; for the classifier ``no_candidates``,
    ``empty_answer`` or ``ok``; for the embedder ``no_vector``, ``other_size`` (a vector whose
    length is not ``dim``) or ``ok``.
    """
    distinct = replies.select("blob_path", "model", "http_status", "body", "replied_at").dropDuplicates()
    parsed = distinct.withColumn("_v", F.try_parse_json("body"))
    is_obj = is_json_object("body")
    candidates = F.try_variant_get("_v", "$.candidates", "array<variant>")
    answer = F.try_variant_get("_v", "$.candidates[0].content.parts[0].text", "string")
    vector = F.try_variant_get("_v", "$.embedding.values", "array<float>")
    outcome = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~is_obj, F.lit("not_json_object"))
        .when((F.col("model") == CLASSIFIER) & F.coalesce(F.size(candidates) == 0, F.lit(False)), F.lit("no_candidates"))
        .when((F.col("model") == CLASSIFIER) & (F.coalesce(strip_whitespace(answer), F.lit("")) == ""), F.lit("empty_answer"))
        .when(F.col("model") == CLASSIFIER, F.lit("ok"))
        .when((F.col("model") == EMBEDDER) & ~F.coalesce(F.size(vector) > 0, F.lit(False)), F.lit("no_vector"))
        .when((F.col("model") == EMBEDDER) & (F.size(vector) != dim), F.lit("other_size"))
        .when(F.col("model") == EMBEDDER, F.lit("ok"))
        .otherwise(F.lit("unknown_model"))
    )
    return (
        parsed.select("model", "blob_path", outcome.alias("outcome"))
        .groupBy("model", "outcome")
        .agg(F.count(F.lit(1)).alias("n_replies"), F.countDistinct("blob_path").alias("n_objects"))
    )
