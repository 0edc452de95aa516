"""Label and embed article texts.

Model results come from a replies table: one row per model call reply, keyed by object path and
model (``classifier`` or ``embedder``). Replaying recorded replies is an equi-join, so enrichment
is a distributed join rather than a loop of calls. For live models, see :mod:`kbspark.operators.models`.

Rules kept from the article flow:

* blank texts (empty or only white space) get ``sistema`` and 768 zeros, with no model call;
* a classifier failure gives ``sistema``; an embedder failure gives 768 zeros;
* the two models fail independently, and error flags say which results are fallbacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbspark.functions.replies import DEFAULT_LABEL, FALLBACK_DIM, is_json_object, label_failed, normalize_label, zero_vector
from kbspark.functions.text import is_blank, strip_whitespace

CLASSIFIER = "classifier"
EMBEDDER = "embedder"


def _reply_order() -> Column:
    # Earliest reply first; among ties the smallest body, NULL last, then the status.
    return F.struct(
        F.col("replied_at"), F.col("body").isNull().alias("_null_body"), F.col("body"), F.col("http_status")
    )


def chosen_replies(replies: DataFrame) -> DataFrame:
    """One reply per object and model, both models side by side:
    ``blob_path, classifier_status, classifier_body, classifier_answered, embedder_*``.

    A single grouped aggregate (``min`` of a struct per model) does it with one shuffle and a
    map-side pre-aggregate; exact duplicate rows collapse on the way.
    """
    picked = replies.groupBy("blob_path").agg(
        F.min(F.when(F.col("model") == CLASSIFIER, _reply_order())).alias("c"),
        F.min(F.when(F.col("model") == EMBEDDER, _reply_order())).alias("e"),
    )
    return picked.select(
        "blob_path",
        F.col("c.http_status").alias("classifier_status"),
        F.col("c.body").alias("classifier_body"),
        F.col("c").isNotNull().alias("classifier_answered"),
        F.col("e.http_status").alias("embedder_status"),
        F.col("e.body").alias("embedder_body"),
        F.col("e").isNotNull().alias("embedder_answered"),
    )


def reply_results(replies: DataFrame) -> DataFrame:
    """The chosen replies reduced to what enrichment needs, each body parsed once:
    ``blob_path, classifier_ok, raw_label, embedder_vector`` (NULL vector when the reply gives none).

    Whether a classifier reply is ok, :func:`kbspark.functions.replies.label_failed` decides. Its raw label
    is NULL when it is not, else the stripped, lowercased answer text (``''`` when a step is missing).
    Parsing happens on the replies side, before the join with the texts.
    """
    parsed = chosen_replies(replies).select(
        "*",
        F.try_parse_json("classifier_body").alias("_cv"),
        F.try_parse_json("embedder_body").alias("_ev"),
    )
    c_ok = ~label_failed("classifier_status", "classifier_body")
    answer = F.try_variant_get("_cv", "$.candidates[0].content.parts[0].text", "string")
    raw = F.when(c_ok, F.lower(strip_whitespace(F.coalesce(answer, F.lit("")))))
    values = F.try_variant_get("_ev", "$.embedding.values", "array<float>")
    e_ok = (
        F.col("embedder_answered")
        & F.coalesce(F.col("embedder_status") == 200, F.lit(False))
        & is_json_object("embedder_body")
        & F.coalesce(F.size(values) > 0, F.lit(False))
    )
    return parsed.select(
        "blob_path",
        c_ok.alias("classifier_ok"),
        raw.alias("raw_label"),
        F.when(e_ok, values).alias("embedder_vector"),
    )


def enrich_documents(texts: DataFrame, replies: DataFrame, dim: int = FALLBACK_DIM) -> DataFrame:
    """Add ``classification, classify_error, embedding, embed_error`` to rows with ``blob_path, text``.

    A missing classifier reply, a status other than 200, a body that is not a JSON object or an empty
    ``candidates`` array is a classifier failure (default label). A reply whose answer is missing further
    down is not a failure; its empty answer maps to the default label through the rules. Any embedder
    reply without a non-empty vector is a failure (``dim`` zeros). Blank texts get the defaults
    with no model call and no error.

    Replies are first cut down to the texts' paths (a semi-join on the narrow path column, so an
    incremental run aggregates only the replies it needs), then joined once (left join on
    ``blob_path``): each text meets each model's reply exactly once however many sinks read the
    result afterwards - as long as the result is staged.
    """
    wanted = replies.join(texts.select("blob_path"), on="blob_path", how="left_semi")
    joined = texts.join(reply_results(wanted), on="blob_path", how="left")
    blank = is_blank("text")
    c_ok = F.coalesce(F.col("classifier_ok"), F.lit(False))
    vec = F.col("embedder_vector")
    return joined.select(
        *texts.columns,
        F.when(blank | ~c_ok, F.lit(DEFAULT_LABEL)).otherwise(normalize_label("raw_label")).alias("classification"),
        F.when(blank, F.lit(False)).otherwise(~c_ok).alias("classify_error"),
        F.when(blank, zero_vector(dim)).otherwise(F.coalesce(vec, zero_vector(dim))).alias("embedding"),
        F.when(blank, F.lit(False)).otherwise(vec.isNull()).alias("embed_error"),
    )


def blank_text_defaults(texts: DataFrame, dim: int = FALLBACK_DIM) -> DataFrame:
    """Add ``blank`` and, for blank texts only, the default label and a zero vector (else NULL)."""
    blank = is_blank("text")
    return texts.withColumn("blank", blank).withColumn(
        "classification", F.when(blank, F.lit(DEFAULT_LABEL))
    ).withColumn("embedding", F.when(blank, zero_vector(dim)))
