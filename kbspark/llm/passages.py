"""Substring dedup: remove passages that stand earlier in the corpus, found by fixed-block anchors.

Documents are cut into reference blocks of half a window, which do not overlap. Every rolling block of
every document probes them; a hit is an anchor. A window that is repeated holds a reference block of its
other copy, so no repeat is missed. From an anchor, the repeat extends over all neighbouring rolling
blocks that are repeated too, and windows inside it are compared whole to find which stands first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.llm import words as W
from kbspark.llm.exchange import (
    KEY_BITS,
    NO_ID,
    ROW,
    Docs,
    answers,
    ask_buckets,
    bucket_count,
    chunk_number,
    chunk_rows,
    chunks,
    expand,
    group_starts,
    identified,
)


def _send_blocks(block: int, buckets: int):
    """Every rolling block, with the number of places it stands at and whether one is a reference block."""

    def pieces(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
        words = W.find_words(texts)
        return W.window_hashes(words, block), words.first

    def gather(reference: np.ndarray, starts: np.ndarray) -> np.ndarray:
        count = np.diff(np.append(starts, len(reference))).astype(np.uint64)
        return np.minimum(count, np.uint64(2)) * np.uint64(2) + np.maximum.reduceat(reference, starts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, (docs, hashes) in enumerate(chunks(batches, pieces, distinct=True)):
            sizes = np.diff(docs.first)
            place = np.arange(len(hashes)) - np.repeat(docs.first[:-1], sizes)
            whole = np.flatnonzero(place + block <= np.repeat(sizes, sizes))
            reference = (place[whole] % block == 0).astype(np.uint64)
            keys = hashes[whole] >> np.uint64(64 - KEY_BITS)
            yield chunk_rows(docs, keys, whole.astype(np.uint64), reference, buckets, chunk_number(k), gather)

    return send


def _find_anchors(keys, notes, places, source, tables):
    """Blocks that stand at several places; those that match a reference block are anchors."""
    starts = group_starts(keys)
    sizes = np.diff(np.append(starts, len(keys)))
    several = np.repeat(np.add.reduceat(notes >> np.uint64(1), starts) > 1, sizes)
    return several, np.repeat(np.maximum.reduceat(notes & np.uint64(1), starts), sizes)


def _send_windows(block: int, buckets: int):
    """The windows inside extended anchors, keyed by both their halves."""

    def send(rows: pa.Table) -> pa.Table:
        docs, places, keys, anchor = answers(rows)
        n = int(docs.first[-1])
        key, repeated, anchors = np.zeros(n + block, np.uint64), np.zeros(n + block + 1, np.int64), np.zeros(n + block + 1, np.int64)
        key[places] = keys
        repeated[places + 1] = 1
        anchors[places + 1] = anchor
        repeated, anchors = np.cumsum(repeated), np.cumsum(anchors)
        at = np.arange(n)
        windows = np.flatnonzero((repeated[at + block] - repeated[at] == block) & (key[at + block] != 0) & (anchors[np.minimum(at + block + 1, n + block)] > anchors[at]))
        inside = docs.first[np.searchsorted(docs.first, windows, side="right")] >= windows + 2 * block
        windows = windows[inside]
        both = W.mix(key[windows] * W.BASE + W.mix(key[windows + block]))
        number = int(rows["chunk"][0].as_py()) & ((1 << 62) - 1)
        nothing = np.zeros(len(windows), np.uint64)
        batch = chunk_rows(docs, both, windows.astype(np.uint64), nothing, buckets, number, lambda notes, starts: notes[starts], 64, ordered=True)
        return pa.Table.from_batches([batch])

    return send


def _find_later(keys, notes, places, source, tables):
    """Windows that are not the first of their kind, by document id, text hash and place."""
    ids, marks, at = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    order = np.argsort(source, kind="stable")
    cuts = np.searchsorted(source[order], np.arange(len(tables) + 1))
    for table, start, end in zip(tables, cuts, cuts[1:]):
        docs, _, _ = Docs.from_bytes(table)
        rows = order[start:end]
        of = np.searchsorted(docs.first, places[rows].astype(np.int64), side="right") - 1
        ids[rows], marks[rows], at[rows] = docs.ids[of], docs.marks[of], places[rows].astype(np.int64) - docs.first[of]
    order = np.lexsort([at, marks, ids, keys])
    starts = group_starts(keys[order])
    first = np.repeat(order[starts], np.diff(np.append(starts, len(keys))))
    later = np.zeros(len(keys), dtype=bool)
    later[order] = (ids[order] != ids[first]) | (marks[order] != marks[first]) | (at[order] != at[first])
    return later, notes


def _collect_removed(window: int):
    """The word spans to remove from each document of a chunk, as begin, end, begin, end, ..."""

    def collect(rows: pa.Table) -> pa.Table:
        found = []
        for row in rows.to_pylist():
            if row["keys"] is None:
                docs, copies, _ = Docs.from_bytes(row["docs"])
                found.append(copies)
            else:
                found.append(expand(row["places"]).astype(np.int64))
        starts = np.concatenate(found)
        removed = np.concatenate([[False], W.covered(int(docs.first[-1]), starts, starts + window), [False]])
        removed_at = np.flatnonzero(removed[1:-1])
        of = np.searchsorted(docs.first, removed_at, side="right") - 1
        new = np.ones(len(of), dtype=bool)
        new[1:] = (np.diff(removed_at) != 1) | (np.diff(of) != 0)
        begins = np.flatnonzero(new)
        ends = np.append(begins, len(of))[1:] - 1
        of = of[begins]
        spans = np.stack([removed_at[begins], removed_at[ends] + 1], axis=1) - docs.first[of][:, None]
        cuts = np.searchsorted(of, np.arange(len(docs.ids) + 1))
        some = np.flatnonzero(np.diff(cuts))
        lists = [spans[cuts[k] : cuts[k + 1]].ravel().astype(np.int32) for k in some]
        return pa.table({"of": pa.array(docs.ids[some]), "of_mark": pa.array(docs.marks[some]), "removed": pa.array(lists, pa.list_(pa.int32()))})

    return collect


def _packed(texts: pa.Array) -> pa.Array:
    """Texts compressed one by one, behind their sizes: the join below moves every text."""
    codec = pa.Codec("zstd", compression_level=3)
    data = (text.as_buffer() for text in texts)
    return pa.array([x.size.to_bytes(8, "little") + (codec.compress(x, asbytes=True) if x.size else b"") for x in data], pa.binary())


def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    n_words, n_removed, kept = [], [], []
    codec = pa.Codec("zstd")
    for packed, spans in zip(texts.to_pylist(), removed.to_pylist()):
        size = int.from_bytes(packed[:8], "little")
        words = codec.decompress(packed[8:], size, asbytes=True).split() if size else []
        n_words.append(len(words))
        for end, begin in zip((spans or [])[::-2], (spans or [])[-2::-2]):
            del words[begin:end]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words))
    values = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(values, ["n_words", "n_removed", "text"])


def removed_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """``of, of_mark`` (a document's id and text hash) and ``removed``, the word spans that stand earlier."""
    buckets, block = bucket_count(docs), window // 2
    anchors = ask_buckets(identified(docs).mapInArrow(_send_blocks(block, buckets), ROW), buckets, _find_anchors)
    windows = anchors.groupBy("chunk").applyInArrow(_send_windows(block, buckets), ROW)
    return ask_buckets(windows, buckets, _find_later).groupBy("chunk").applyInArrow(_collect_removed(window), "of bigint, of_mark bigint, removed array<int>")


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of each document.

    Words are separated by white space. A word goes if a run of ``window`` words (an even number) over it
    also starts earlier: in a document with a smaller id, or before in the same one. Rows that share an id
    are ordered by a hash of their texts, null ids come first, and rows equal in both are one document.
    ``text`` is the words that stay, joined by single spaces; a null text has none.
    """
    spans = removed_spans(docs, window).groupBy("of", "of_mark").agg(F.first("removed").alias("removed"))
    rest = F.arrow_udf(_without, "n_words bigint, n_removed bigint, text string")
    texts = identified(docs).withColumn("text", F.arrow_udf(_packed, "binary")("text"))
    same = (F.col("doc_id") == F.col("of")) & (F.col("mark") == F.col("of_mark"))
    found = texts.join(spans, same, "left").select("doc_id", rest("text", "removed").alias("rest"))
    return found.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "rest.*")


def passage_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, how many stood earlier, and a hash of the rest."""
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "text")
