"""A client for the article models whose transport can be exchanged.

The client writes the request bodies and reads the replies. A transport takes requests
(``blob_path, model, request``) and returns the same keys with ``http_status`` and ``body``, NULL where no
reply came: :func:`recorded_transport` answers from stored replies, :func:`live_transport` sends them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.functions import replies as R
from kbspark.functions.text import is_blank
from kbspark.operators.enrich import CLASSIFIER, EMBEDDER, chosen_replies
from kbspark.session import ship_package

Transport = Callable[[DataFrame], DataFrame]
# (model, request body) -> (status, reply body)
Send = Callable[[str, str], tuple[int, str]]

REPLY_SCHEMA = "blob_path string, model string, request string, http_status int, body string"


def model_calls(texts: DataFrame) -> DataFrame:
    """One request per non-blank text and model: ``blob_path, model, request``."""
    requests = F.create_map(F.lit(CLASSIFIER), R.classify_request("text"), F.lit(EMBEDDER), R.embed_request("text"))
    return texts.where(~is_blank("text")).select("blob_path", F.explode(requests).alias("model", "request"))


def recorded_transport(replies: DataFrame) -> Transport:
    """Answer each request with the reply recorded for its object and model."""

    def send(calls: DataFrame) -> DataFrame:
        def reply(model: str):
            return F.struct(
                F.lit(model).alias("model"), F.col(f"{model}_status").cast("int").alias("http_status"), F.col(f"{model}_body").alias("body")
            )

        answers = chosen_replies(replies).select("blob_path", F.inline(F.array(reply(CLASSIFIER), reply(EMBEDDER))))
        return calls.join(answers, on=["blob_path", "model"], how="left")

    return send


def live_transport(sender_factory: Callable[[], Send]) -> Transport:
    """Send each request from the executors. The picklable factory runs once per task.

    A call that raises gives no reply and leaves the others unharmed. Write the result to storage before
    reading it twice: Spark repeats calls of tasks that it runs again.
    """

    def attempt(send: Send, model: str, request: str) -> tuple[int | None, str | None]:
        try:
            return send(model, request)
        except Exception:  # its text may hold credentials, so it is not kept
            return None, None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = sender_factory()
        for batch in batches:
            got = [attempt(send, model, request) for model, request in zip(batch["model"], batch["request"])]
            yield batch.assign(
                http_status=pd.array([status for status, _ in got], dtype="Int32"), body=pd.Series([body for _, body in got], index=batch.index, dtype=object)
            )

    def send_all(calls: DataFrame) -> DataFrame:
        ship_package(calls.sparkSession)
        return calls.select("blob_path", "model", "request").mapInPandas(run, REPLY_SCHEMA)

    return send_all


def call_article_models(texts: DataFrame, transport: Transport) -> DataFrame:
    """Send every non-blank text to both models; one row per text and model.

    ``failed`` marks fallback values: the default label, or zeros. ``classification`` is NULL for the
    embedder, ``embedding`` for the classifier.
    """
    replies = transport(model_calls(texts))
    classifies = F.col("model") == CLASSIFIER
    read = replies.withColumn("vector", F.when(~classifies, R.reply_vector("http_status", "body")))
    return read.select(
        "blob_path",
        "model",
        "request",
        "http_status",
        F.when(classifies, R.label_failed("http_status", "body")).otherwise(F.col("vector").isNull()).alias("failed"),
        F.when(classifies, R.normalize_label(R.parse_label("http_status", "body"))).alias("classification"),
        F.when(~classifies, F.coalesce("vector", R.zero_vector())).alias("embedding"),
    )
