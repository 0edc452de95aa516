"""N-gram Jaccard join: documents whose sets of word shingles are nearly equal, by token-combination prefixes.

Tokens are shingles, ordered from rare to frequent. Two sets that are similar enough share a token among
the first few of each (a prefix). Rare tokens of the prefix are index keys as they are. Frequent ones would
bring many unrelated documents together, so a longer prefix is taken and pairs of neighbouring frequent
tokens are the keys: each token that only one of the sets has spoils two pairs at most, hence one pair
survives in both.

Documents linked by index keys are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.llm import words as W
from kbspark.llm.exchange import KEY_BITS, NO_ID, ROW, answers, ask_buckets, bucket_count, chunk_number, chunk_rows, chunks, group_starts, identified
from kbspark.llm.links import components, links_within, stored
from kbspark.operators.prefilter import likely_matches

FREQUENT = 5  # tokens in 2**5 documents or more are frequent
SETS = "doc_id bigint, mark bigint, n bigint, tokens array<bigint>, classes binary"


def shingle_sets(texts: W.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, hashed; a text of fewer words, but not none, has one."""
    words = W.find_words(texts, lower=True)
    counts, text_of = np.diff(words.first), words.text_of()
    whole = W.whole_windows(words, size)
    found, owner = [W.window_hashes(words, size)[whole]], [text_of[whole]]
    for n in range(1, size):
        if (short := np.flatnonzero(counts == n)).size:
            found.append(W.window_hashes(words, n)[words.first[short]] + np.uint64(n))
            owner.append(short)
    keys, owner = np.concatenate(found) >> np.uint64(64 - KEY_BITS), np.concatenate(owner)
    order = np.lexsort([keys, owner])
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def shared_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's number of shingles ``n`` and, if other documents hold enough of them for a link,
    those shingles from rare to frequent (``tokens``) with the powers of two of their document counts."""
    buckets = bucket_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, (table, keys) in enumerate(chunks(batches, lambda texts: shingle_sets(texts, size))):
            ones = np.ones(len(keys), np.uint64)
            yield chunk_rows(table, keys, np.arange(len(keys), dtype=np.uint64), ones, buckets, chunk_number(k), np.add.reduceat)

    def answer(keys, counts, places, source, tables):
        starts = group_starts(keys)
        total = np.add.reduceat(counts, starts)
        total = np.repeat(total, np.diff(np.append(starts, len(keys))))
        return total > 1, np.log2(total.astype(float)).astype(np.uint64)

    def collect(rows: pa.Table) -> pa.Table:
        table, places, keys, classes = answers(rows)
        of = np.searchsorted(table.first, places, side="right") - 1
        n = np.diff(table.first)
        order = np.lexsort([keys, classes, of])
        keys, classes, of = keys[order], classes[order].astype(np.uint8), of[order]
        cuts = np.searchsorted(of, np.arange(len(n) + 1))
        enough = (100 * np.diff(cuts) >= percent * n) & (n > 0) & (table.ids != NO_ID)
        tokens = [keys[a:b].view(np.int64) if good else None for a, b, good in zip(cuts, cuts[1:], enough)]
        kinds = [classes[a:b].tobytes() if good else None for a, b, good in zip(cuts, cuts[1:], enough)]
        return pa.table(
            {
                "doc_id": pa.array(table.ids), "mark": pa.array(table.marks), "n": pa.array(n),
                "tokens": pa.array(tokens, pa.list_(pa.int64())), "classes": pa.array(kinds, pa.binary()),
            }
        )

    sent = identified(docs).mapInArrow(send, ROW)
    return ask_buckets(sent, buckets, answer).groupBy("chunk").applyInArrow(collect, SETS)


def index_keys(percent: int):
    """A function from tokens, their classes and the set size to the index keys of a set."""

    def keys(tokens: pa.Array, classes: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for row, kinds, n in zip(tokens, classes.to_pylist(), sizes.to_pylist()):
            row = row.values.to_numpy().view(np.uint64)
            frequent = np.frombuffer(kinds, np.uint8) >= FREQUENT
            place = np.arange(len(row)) + n - len(row)  # tokens of no other document come first
            prefix = n - -(-percent * n // 100) + 1
            longer = 2 * n * (100 - percent) // 100 + 2
            pairs = np.flatnonzero(frequent[:-1] & (place[1:] < longer))
            out.append(np.concatenate([row[~frequent & (place < prefix)], W.mix(row[pairs] * W.BASE + row[pairs + 1])]).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return F.arrow_udf(keys, "array<bigint>")


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each document.

    Texts are lower-cased (A-Z) and split at white space; a document's set holds its different runs of
    ``size`` words, or all its words if they are fewer. Documents link when their common shingles are at
    least ``percent`` in 100 of all shingles of both. ``component_id`` is the smallest id that links
    reach. A document without words links with nothing. Rows that share an id are one document with
    several texts, but keep a row each; rows without an id have no component. Shingles are compared by
    48-bit hashes.
    """
    sets = stored(shared_sets(docs, size, percent), "shingle-sets")
    likely = sets.filter(F.col("tokens").isNotNull())
    # Equal sets are one class: all their tokens are shared, and the tokens are the same.
    apart = F.when(F.size("tokens") < F.col("n"), F.struct("doc_id", "mark"))
    classes = likely.groupBy("n", F.xxhash64("tokens").alias("h1"), F.xxhash64(F.lit(1), "tokens").alias("h2"), apart.alias("apart"))
    classes = stored(
        classes.agg(F.min("doc_id").alias("id"), F.min_by(F.struct("tokens", "classes"), "doc_id").alias("set")).select("id", "n", "h1", "h2", "apart", "set.*"),
        "shingle-classes",
    )
    same = likely.select("doc_id", "n", F.xxhash64("tokens").alias("h1"), F.xxhash64(F.lit(1), "tokens").alias("h2")).join(
        classes.filter("apart IS NULL").select("n", "h1", "h2", "id").hint("merge"), ["n", "h1", "h2"]
    )
    copies = same.filter("doc_id > id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))

    keyed = stored(classes.select("id", F.explode(index_keys(percent)("tokens", "classes", "n")).alias("key")), "index-keys")
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("last > hub").select("key", "hub")
    maybe = components(keyed.join(hubs.hint("merge"), "key").filter("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())

    links = links_within(likely_matches(classes, "id", maybe.select("id")).join(maybe.hint("merge"), "id"), percent)
    found = components(copies.union(links))
    own = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return sets.select(own, F.col("n").alias("n_shingles")).join(found.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents that are the smallest id of their component, unchanged; rows without an id stay."""
    extra = classes.filter("component_id < doc_id").select(F.col("doc_id").alias("of")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["of"], "left_anti")
