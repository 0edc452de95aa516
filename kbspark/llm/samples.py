"""Bounded samples of labelled texts to fit models on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """A fixed fold of each document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column | None, rows: int) -> pa.Table:
    """At most ``rows`` labelled texts, columns ``text`` and ``label``, the same ones on every run.

    ``learn`` is a condition on ``doc_id`` that the rows must meet. Rows with a null label or id are
    not used. The sample is the start of the order by a hash of the id; only it reaches the driver.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    if learn is not None:
        known = known.filter(learn)
    # rows bounds the broadcast
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label", "text").limit(rows)
    return found.select(F.coalesce("text", F.lit("")).alias("text"), "label").toArrow()
