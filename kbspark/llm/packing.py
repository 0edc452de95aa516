"""Packing: group documents of similar length into batches with little padding.

Dynamic programming over the histogram of lengths picks the bucket lengths that need the fewest padding
tokens in all. Inside a bucket, documents fill batches up to a token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.llm import words as W
from kbspark.llm.tokens import part_encoder
from kbspark.session import new_work_dir


def _last_buckets(before: np.ndarray, many: np.ndarray, tokens: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each cell, where the bucket that ends with it best begins, and the least padding up to there.

    ``before`` is the least padding of the cells before each. The best beginnings never go back from one
    cell to the next, so those found for some cells bound the search for the cells between them.
    """
    n = len(longest)
    begin, best = np.zeros(n, np.int64), np.zeros(n, np.int64)
    step = 1 << n.bit_length()
    while step := step >> 1:
        ends = np.arange(step - 1, n, 2 * step)
        low = np.where(ends >= step, begin[ends - step], 0)
        high = np.where(ends + step < n, np.minimum(begin[np.minimum(ends + step, n - 1)], ends), ends)
        sizes = high - low + 1
        first = np.cumsum(sizes) - sizes
        i, j = np.arange(sizes.sum()) - np.repeat(first - low, sizes), np.repeat(ends, sizes)
        padding = before[i] + longest[j] * (many[j + 1] - many[i]) - (tokens[j + 1] - tokens[i])
        best[ends] = np.minimum.reduceat(padding, first)
        least = np.flatnonzero(padding == best[j])
        begin[ends] = i[least[np.unique(j[least], return_index=True)[1]]]
    return begin, best


def best_boundaries(counts: np.ndarray, totals: np.ndarray, longest: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths with the least padding.

    The cells of a histogram, shortest first, hold ``counts`` documents with ``totals`` tokens, the
    longest of ``longest`` tokens. Each bucket takes consecutive cells and is as long as the last one.
    """
    n = len(counts)
    if n == 0:
        return []
    many, tokens = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(totals)])
    best, cuts = many[1:] * longest - tokens[1:], []
    for _ in range(min(buckets, n) - 1):
        cut, best = _last_buckets(np.concatenate([[0], best[:-1]]), many, tokens, longest)
        cuts.append(cut)
    found, j = [], n - 1
    for cut in reversed(cuts):
        found.append(int(longest[j]))
        j = int(cut[j]) - 1
        if j < 0:
            break
    else:
        found.append(int(longest[j]))
    return found[::-1]


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document, one end token included; null texts have only that."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoder = part_encoder(tokenizer)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(encoder.count(part) + 1 for _, _, part in W.text_slices(texts))]))

    return docs.select("doc_id", count(docs["text"]).alias("n_tokens"))


def length_buckets(lengths: DataFrame, buckets: int) -> list[int]:
    """The best bucket lengths for the column ``n_tokens``.

    The histogram has a row for each different length. It stays small: ``n`` different lengths take a
    corpus of ``n * n / 2`` tokens at least.
    """
    table = lengths.groupBy("n_tokens").agg(F.count("*").alias("count")).toArrow().sort_by("n_tokens")
    longest, counts = table["n_tokens"].to_numpy(), table["count"].to_numpy()
    return best_boundaries(counts, counts * longest, longest, buckets)


def _batches(budget: int):
    """Number the documents of each partition, which come in order of bucket, by batch."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id, bucket, room = (TaskContext.get().partitionId() << 33) - 1, -1, 0
        for rows in batches:
            lengths = rows.column("bucket_length").to_numpy()
            ids = np.zeros(len(lengths), np.int64)
            starts = np.flatnonzero(np.diff(lengths, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], len(lengths))):
                holds = max(1, budget // int(lengths[start]))
                if lengths[start] != bucket:
                    bucket, room = lengths[start], 0
                place = np.arange(end - start) + holds - room  # counted from the start of the open batch
                ids[start:end] = batch_id + place // holds
                last = int(place[-1])
                batch_id, room = batch_id + last // holds, holds - 1 - last % holds
            yield rows.append_column("batch_id", pa.array(ids))

    return number


def pack(docs: DataFrame, tokenizer: str, buckets: int = 16, budget: int = 65536) -> DataFrame:
    """``doc_id, n_tokens, bucket_length, batch_id`` of each document.

    A batch holds documents of one bucket, as many as fit when each is padded to ``bucket_length``
    (at least one, so a document longer than ``budget`` is a batch of its own). Every row gets a
    place, rows with equal or null ids too; no text is cut. ``tokenizer`` is a tokenizer file that
    every worker can read. Token counts are kept in shared storage, so each text is encoded once.
    """
    spark: SparkSession = docs.sparkSession
    path = new_work_dir(spark, "token-counts")
    counted = token_counts(docs, tokenizer)
    counted.write.parquet(path)
    lengths = spark.read.schema(counted.schema).parquet(path)
    bounds = length_buckets(lengths, buckets)
    if not bounds:
        return lengths.select("doc_id", "n_tokens", F.lit(0).cast("bigint").alias("bucket_length"), F.lit(0).cast("bigint").alias("batch_id"))
    fitting = F.least(*(F.when(F.col("n_tokens") <= b, F.lit(b)) for b in bounds), F.lit(bounds[-1]))
    spread = F.xxhash64("doc_id", "n_tokens", F.monotonically_increasing_id())
    placed = lengths.select("doc_id", "n_tokens", fitting.cast("bigint").alias("bucket_length"), spread.alias("spread"))
    ordered = placed.repartitionByRange("bucket_length", "spread").sortWithinPartitions("bucket_length", "spread").drop("spread")
    kind = next(f.dataType.simpleString() for f in docs.schema if f.name == "doc_id")
    return ordered.mapInArrow(_batches(budget), f"doc_id {kind}, n_tokens bigint, bucket_length bigint, batch_id bigint")
