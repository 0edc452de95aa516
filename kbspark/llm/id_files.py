"""Token-id files: whole texts as coded ids, in order of document id.

A file set is a Parquet folder. Each row is a shard: a run of whole documents whose ids are coded
together by :mod:`kbspark.llm.id_coder`, with the ids and lengths of the documents beside them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kbspark.llm import words as W
from kbspark.llm.id_coder import decode_ids, encode_ids
from kbspark.llm.tokens import part_encoder

SHARD_IDS = 4_000_000
SHARD = "part int, shard int, n_ids bigint, doc_ids array<bigint>, lengths array<int>, coded binary"


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text and write the file set to the new folder ``path``.

    ``tokenizer`` is the tokenizer file, readable on every worker. ``end_id`` follows each document; a
    null text has no other id. Documents are ordered by ``doc_id`` (null first), then text.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = part_encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, lengths, names = [], [], []

        def full() -> pa.RecordBatch:
            joined, sizes = np.concatenate(ids), np.concatenate(lengths)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(joined)], pa.int64()),
                    pa.array([[n for x in names for n in x]], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int32())),
                    pa.array([encode_ids(joined)], pa.binary()),
                ],
                ["part", "shard", "n_ids", "doc_ids", "lengths", "coded"],
            )

        for batch in batches:
            for low, high, texts in W.text_slices(batch.column("text")):
                found, sizes = encoder.encode(texts)
                ids.append(np.insert(found, np.cumsum(sizes), end_id).astype(np.uint32))
                lengths.append(sizes.astype(np.int32) + 1)
                names.append(batch.column("doc_id").slice(low, high - low).to_pylist())
                if sum(map(len, ids)) >= SHARD_IDS:
                    yield full()
                    shard, ids, lengths, names = shard + 1, [], [], []
        if ids:
            yield full()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Shards as rows without their coded ids, the ids, and where each document starts in them."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            ids = decode_ids(row.pop("coded"))
            yield row, ids, np.concatenate([[0], np.cumsum(row["lengths"])]).astype(np.int64)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the end id included, of each document in a file set."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, starts in _documents(batches):
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), lists], ["doc_id", "ids"])

    return spark.read.schema(SHARD).parquet(path).select("doc_ids", "lengths", "coded").mapInArrow(decoded, "doc_id bigint, ids array<int>")


def id_checksums(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document: its place among all ids, their number and their crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, starts in _documents(batches):
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, starts[1:])]
            n = len(sums)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["shard"], np.int32)),
                    pa.array(starts[:-1]), pa.array(np.diff(starts)), pa.array(sums, pa.int64()),
                ],
                ["doc_id", "part", "shard", "before", "n_tokens", "ids_crc32"],
            )

    files = spark.read.schema(SHARD).parquet(path)
    found = files.select("part", "shard", "doc_ids", "lengths", "coded").mapInArrow(
        checked, "doc_id bigint, part int, shard int, before bigint, n_tokens bigint, ids_crc32 bigint"
    )
    sizes = files.select("part", "shard", "n_ids")
    earlier = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per part: as many as the writing job had tasks
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", earlier(Window.orderBy("part")).alias("part_start"))
    shards = sizes.select("part", "shard", earlier(Window.partitionBy("part").orderBy("shard")).alias("shard_start"))
    return found.join(shards.join(parts, "part"), ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
