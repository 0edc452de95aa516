"""Find which hashed pieces of text occur more than once in a corpus, moving few bytes for each piece.

Texts are taken in chunks of some megabytes. A chunk sends each different piece once, however often it
holds it, so a very common piece costs one entry a chunk. Entries are dealt out by hash; a row holds all
entries of one chunk for one bucket, sorted and compressed to about five bytes each. Every bucket answers
with the entries that it has seen more than once, and the answers meet again by chunk.

There are :data:`BUCKETS` times as many buckets as ``spark.sql.shuffle.partitions``; a bucket must fit into a
task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.llm import words as W

CHUNK_BYTES = 8 << 20
KEY_BITS = 48
BUCKETS = 2
ROW = "chunk bigint, bucket int, docs binary, keys binary, places binary, notes binary"
NO_ID = -(1 << 63)  # stands for a null document id, which comes first


def squeeze(numbers: np.ndarray) -> bytes:
    """Compress unsigned numbers byte by byte: all lowest bytes, then the next, up to the largest."""
    numbers = np.ascontiguousarray(numbers, dtype=np.uint64)
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8) if len(numbers) else 1
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()
    return bytes([width]) + len(numbers).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def expand(data: bytes) -> np.ndarray:
    width, n = data[0], int.from_bytes(data[1:5], "little")
    planes = np.frombuffer(pa.decompress(data[5:], width * n, codec="zstd"), np.uint8).reshape(width, n)
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = planes.T
    return out.view(np.uint64).ravel()


def squeeze_sorted(numbers: np.ndarray) -> bytes:
    return squeeze(np.diff(numbers, prepend=np.uint64(0)))


def expand_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(expand(data), dtype=np.uint64)


@dataclass
class Docs:
    """The documents of a chunk, ordered by id, then text hash; ``first`` numbers their pieces."""

    ids: np.ndarray
    marks: np.ndarray
    first: np.ndarray  # one more than documents

    def holding(self, places: np.ndarray) -> Docs:
        """The documents of these pieces; their numbers stay."""
        used = np.unique(np.searchsorted(self.first, places.astype(np.int64), side="right") - 1)
        return Docs(self.ids[used], self.marks[used], self.first[used])

    def to_bytes(self, copies: np.ndarray = np.zeros(0, np.uint64), originals: np.ndarray = np.zeros(0, np.uint64)) -> bytes:
        """With the places of pieces that stood earlier in the chunk, and where."""
        parts = [self.ids.view(np.uint64), self.marks.view(np.uint64), self.first.astype(np.uint64), copies, originals]
        return b"".join(len(x).to_bytes(4, "little") + x for x in map(squeeze, parts))

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[Docs, np.ndarray, np.ndarray]:
        parts, at = [], 0
        while at < len(data):
            size = int.from_bytes(data[at : at + 4], "little")
            parts.append(expand(data[at + 4 : at + 4 + size]))
            at += 4 + size
        ids, marks, first, copies, originals = parts
        return cls(ids.view(np.int64), marks.view(np.int64), first.astype(np.int64)), copies.astype(np.int64), originals.astype(np.int64)


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``mark`` and ``text``; the mark, a hash of the text, tells apart rows that share an id."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))


def chunks(batches: Iterator[pa.RecordBatch], pieces: Callable[[W.Texts], tuple[np.ndarray, np.ndarray]], distinct: bool = False) -> Iterator[tuple[Docs, np.ndarray]]:
    """Documents and the hashes of their pieces, in runs of about ``CHUNK_BYTES`` of text.

    The batches come from :func:`identified`. ``pieces`` gives the hashes of several texts and the first
    one of each text. ``distinct`` takes only one of the rows that are equal in id and text.
    """
    for batch in batches:
        all_ids, all_marks, all_texts = batch.column("doc_id").to_numpy(), batch.column("mark").to_numpy(), batch.column("text")
        for low, high, _ in W.text_slices(all_texts, CHUNK_BYTES):
            ids, marks = all_ids[low:high], all_marks[low:high]
            order = np.lexsort([marks, ids])
            if distinct:
                order = order[np.append(True, (np.diff(ids[order]) != 0) | (np.diff(marks[order]) != 0))]
            hashes, sizes = [], []
            for _, _, part in W.text_slices(all_texts.slice(low, high - low).take(pa.array(order))):
                found, first = pieces(part)
                hashes.append(found)
                sizes.append(np.diff(first))
            first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            yield Docs(ids[order], marks[order], first), np.concatenate(hashes)


def chunk_rows(docs: Docs, keys: np.ndarray, places: np.ndarray, notes: np.ndarray, buckets: int, number: int, gather, bits: int = KEY_BITS, ordered: bool = False) -> pa.RecordBatch:
    """One row for each bucket that gets entries, and one with the documents.

    ``bits`` is the size of the keys. ``ordered`` sends the documents of the entries with each row, for
    buckets that need to know which entry stands first in the corpus.

    ``places`` are in order. Of equal keys only the first is sent, with ``gather(notes, starts)`` of all.
    """
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    table = docs.to_bytes(places[~new], places[starts][group[~new]])
    notes = gather(notes[order], starts) if len(starts) else notes
    keys, places = keys[starts], places[starts]
    bucket = ((keys >> np.uint64(bits - 32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    chunk = int(W.mix(np.array([number], np.uint64)).view(np.int64)[0])
    rows = [(chunk, number % buckets, table, None, None, None)]
    for b in np.flatnonzero(np.diff(cuts)):
        at = slice(cuts[b], cuts[b + 1])
        table = docs.holding(places[at]).to_bytes() if ordered else None
        rows.append((chunk, int(b), table, squeeze_sorted(keys[at]), squeeze(places[at]), squeeze(notes[at])))
    return to_batch(rows)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(list(x), kind) for x, kind in zip(zip(*rows), kinds)], ["chunk", "bucket", "docs", "keys", "places", "notes"])


def chunk_number(count: int) -> int:
    """A number that no other chunk has; ``count`` counts the chunks of this task."""
    return (TaskContext.get().partitionId() << 24) + count


def ask_buckets(sent: DataFrame, buckets: int, answer: Callable) -> DataFrame:
    """Bring the entries of each bucket together and send the answers on.

    ``answer(keys, notes, places, source, tables)`` sees all entries of a bucket, sorted by key, with
    the number of the row each came from, and gives which entries to return and their new notes.
    ``tables`` are those rows' documents, or None where a row has none.
    """

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["keys"] is None:
                    yield to_batch([tuple(row.values())])
                else:
                    rows.append(row)
        if not rows:
            return
        parts = [expand_sorted(row["keys"]) for row in rows]
        source = np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) for x in parts])
        keys = np.concatenate(parts)
        del parts
        notes, places = (np.concatenate([expand(row[name]).astype(np.uint32) for row in rows]) for name in ("notes", "places"))
        order = np.argsort(keys, kind="stable")
        tables = [row["docs"] for row in rows]
        chosen, new_notes = answer(keys[order], notes[order], places[order], source[order], tables)
        back, said = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), np.uint32)
        back[order], said[order] = chosen, new_notes
        cuts = np.searchsorted(source, np.arange(len(rows) + 1))
        for row, start, end in zip(rows, cuts, cuts[1:]):
            at = np.flatnonzero(back[start:end]) + start
            if len(at):
                yield to_batch([(row["chunk"], row["bucket"], None, squeeze_sorted(keys[at]), squeeze(places[at]), squeeze(said[at]))])

    return sent.repartitionById(buckets, sent["bucket"]).mapInArrow(bucket, ROW)


def answers(rows: pa.Table) -> tuple[Docs, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's documents, and the places, keys and notes of all its pieces that buckets returned.

    Pieces that stood earlier in the chunk get what their first one got.
    """
    places, keys, notes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for row in rows.to_pylist():
        if row["keys"] is None:
            docs, copies, originals = Docs.from_bytes(row["docs"])
        else:
            places.append(expand(row["places"]).astype(np.int64))
            keys.append(expand_sorted(row["keys"]))
            notes.append(expand(row["notes"]))
    places, keys, notes = map(np.concatenate, (places, keys, notes))
    order = np.argsort(places)
    places, keys, notes = places[order], keys[order], notes[order]
    if len(places):
        at = np.minimum(np.searchsorted(places, originals), len(places) - 1)
        known = places[at] == originals
        places = np.concatenate([places, copies[known]])
        keys, notes = np.concatenate([keys, keys[at[known]]]), np.concatenate([notes, notes[at[known]]])
        order = np.argsort(places)
        places, keys, notes = places[order], keys[order], notes[order]
    return docs, places, keys, notes


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def bucket_count(df: DataFrame) -> int:
    return BUCKETS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
