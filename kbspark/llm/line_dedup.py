"""Line dedup: remove lines that many documents share, in a way that later additions and deletions can undo.

An exact table counts the documents of each line key. Cuckoo filters, one per shard of the keys, hold
the keys that reach the limit; unlike Bloom filters they can forget a key again. A document's lines are
first looked up in the filters, and only the hits are checked against the exact counts.

The filters have a fixed size, so they can be broadcast at any corpus size. One that is full answers
"maybe" to every key; the exact counts then decide alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.llm import words as W
from kbspark.session import new_work_dir

SHARDS = 256
BUCKETS = 1 << 12  # of four slots of two bytes each: 32 KB a shard
SLOTS = 4
MAX_MOVES = 500
KEY = "struct<a: bigint, b: bigint>"


class CuckooFilter:
    """A set of 16-bit fingerprints with insertion, deletion and lookup. ``None`` as table: full."""

    def __init__(self, table: np.ndarray | None = None, full: bool = False):
        self.table = None if full else (np.zeros((BUCKETS, SLOTS), np.uint16) if table is None else table)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(BUCKETS, SLOTS).copy()) if data else cls(full=True)

    def to_bytes(self) -> bytes:
        return b"" if self.table is None else self.table.tobytes()

    @staticmethod
    def places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints and both buckets of keys; each bucket follows from the other and the fingerprint."""
        prints = np.maximum(b & np.uint64(0xFFFF), np.uint64(1))
        one = (a >> np.uint64(20)) % np.uint64(BUCKETS)
        return prints.astype(np.uint16), one, one ^ (W.mix(prints) % np.uint64(BUCKETS))

    def insert(self, a: np.ndarray, b: np.ndarray) -> None:
        for mark, one, two in zip(*(x.tolist() for x in self.places(a, b))):
            if self.table is None:
                return
            for bucket in (one, two):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
            else:
                self._move(mark, two)

    def _move(self, mark: int, bucket: int) -> None:
        """Push fingerprints on to their other buckets until one finds a free slot."""
        for k in range(MAX_MOVES):
            slot = k % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket ^= int(W.mix(np.array([mark], np.uint64))[0] % np.uint64(BUCKETS))
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return
        self.table = None

    def delete(self, a: np.ndarray, b: np.ndarray) -> None:
        """Forget keys that were inserted. A full filter stays full until it is built anew."""
        if self.table is None:
            return
        for mark, one, two in zip(*(x.tolist() for x in self.places(a, b))):
            for bucket in (one, two):
                found = np.flatnonzero(self.table[bucket] == mark)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set; keys in the set always are."""
        if self.table is None:
            return np.ones(len(a), dtype=bool)
        prints, one, two = self.places(a, b)
        return ((self.table[one] == prints[:, None]) | (self.table[two] == prints[:, None])).any(axis=1)


def line_keys(texts: W.Texts) -> tuple[W.Lines, np.ndarray, np.ndarray, np.ndarray]:
    """Lines, whether each has a non-empty key, and 128-bit hashes of the keys.

    A key is the line without white space at its ends, A-Z lower-cased: the bytes from its first word
    to its last.
    """
    lines, words = W.find_lines(texts), W.find_words(texts)
    n = len(lines.begin)
    line_of = np.searchsorted(lines.begin, words.begin, side="right") - 1
    filled = np.bincount(line_of, minlength=n) > 0
    last = np.cumsum(np.bincount(line_of, minlength=n))
    begin, end = np.zeros(n, np.int64), np.zeros(n, np.int64)
    begin[filled] = words.begin[np.concatenate([[0], last[:-1]])[filled]]
    end[filled] = words.end[last[filled] - 1]
    data = W.LOWER[texts.data]
    return lines, filled, W.span_hashes(data, begin, end), W.span_hashes(data, begin, end, seed=1)


def _key_lists(chosen: list[np.ndarray], a: list[np.ndarray], b: list[np.ndarray], sizes: list[np.ndarray]) -> pa.Array:
    """Lists of key structs, one list per text."""
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    offsets = np.concatenate([[0], np.cumsum(join(sizes, np.int64))]).astype(np.int32)
    keys = [pa.array(join([x[c] for x, c in zip(side, chosen)], np.uint64).view(np.int64)) for side in (a, b)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(keys, ["a", "b"]))


def distinct_keys(spark: SparkSession, filters: dict[int, bytes] | None = None):
    """A function from a text column to its distinct non-empty line keys, or those the filters may hold."""
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf(f"array<{KEY}>")
    def keys(texts: pa.Array) -> pa.Array:
        known = None if shared.value is None else {k: CuckooFilter.from_bytes(v) for k, v in shared.value.items()}
        chosen, first, second, sizes = [], [], [], []
        for _, _, part in W.text_slices(texts):
            lines, filled, a, b = line_keys(part)
            text_of = lines.text_of()
            salt = W.mix(text_of.astype(np.uint64) + np.uint64(1))
            _, later = W.occurrences(np.where(filled, a ^ salt, np.uint64(0)))
            keep = filled & ~later
            if known is not None:
                shard = (a % np.uint64(SHARDS)).astype(np.int64)
                for k in np.unique(shard[keep]):
                    at = np.flatnonzero(keep & (shard == k)) if k in known else None
                    if at is None:
                        keep &= shard != k
                    else:
                        keep[at] = known[k].holds(a[at], b[at])
            chosen.append(keep)
            first.append(a)
            second.append(b)
            sizes.append(np.bincount(text_of[keep], minlength=len(part)))
        return _key_lists(chosen, first, second, sizes)

    return keys


@dataclass
class LineIndex:
    """Exact document counts of line keys (``shard, a, b, n_docs``) and filters of the frequent ones."""

    counts: DataFrame
    filters: DataFrame  # shard, filter
    least: int


def count_lines(docs: DataFrame) -> DataFrame:
    """How many documents hold each line key. Each row of ``docs`` is a document."""
    keys = distinct_keys(docs.sparkSession)
    return (
        docs.select(F.explode(keys(docs["text"])).alias("key"))
        .groupBy(F.col("key.a").alias("a"), F.col("key.b").alias("b"))
        .agg(F.count("*").alias("n_docs"))
        .select(F.pmod(F.col("a"), F.lit(SHARDS)).cast("int").alias("shard"), "a", "b", "n_docs")
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def line_report(docs: DataFrame, index: LineIndex) -> DataFrame:
    """One row per document: its lines before dropping, how many went, and a hash of the rest."""
    lines = F.col("lines")
    return drop_lines(docs.select("doc_id", "text"), index).select(
        F.col("doc.doc_id").alias("doc_id"), lines["n_lines"].alias("n_lines"), lines["n_dropped"].alias("n_dropped"),
        F.sha2(lines["text"], 256).alias("kept_sha256"), lines["text"].alias("text"),
    )


def _changed_filter(key: tuple, old: pa.Table, changes: pa.Table) -> pa.Table:
    shard = key[0].as_py()
    data = old["filter"].to_pylist()
    table = CuckooFilter.from_bytes(data[0]) if data else CuckooFilter()
    a, b = (changes[name].to_numpy().view(np.uint64) for name in ("a", "b"))
    enters = changes["enters"].to_numpy(zero_copy_only=False).astype(bool)
    table.delete(a[~enters], b[~enters])
    table.insert(a[enters], b[enters])
    return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([table.to_bytes()], pa.binary())})


def _changed_filters(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Filters after keys reached the limit (``enters``) or fell below it."""
    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_changed_filter, "shard int, filter binary")


def empty_index(spark: SparkSession, least: int = 10) -> LineIndex:
    """An index that drops lines found in at least ``least`` documents, before any document is added."""
    counts = spark.createDataFrame([], "shard int, a bigint, b bigint, n_docs bigint")
    return LineIndex(counts, spark.createDataFrame([], "shard int, filter binary"), least)


def _update(index: LineIndex, docs: DataFrame, sign: int) -> LineIndex:
    changed = count_lines(docs).withColumn("n_docs", sign * F.col("n_docs"))
    both = index.counts.withColumn("before", F.col("n_docs")).unionByName(changed.withColumn("before", F.lit(0).cast("long")))
    counts = both.groupBy("shard", "a", "b").agg(F.sum("n_docs").alias("n_docs"), F.sum("before").alias("before"))
    counts = _stored(counts.filter((F.col("n_docs") > 0) | (F.col("before") > 0)), "line-counts")
    enters, was_in = F.col("n_docs") >= index.least, F.col("before") >= index.least
    changes = counts.filter(enters != was_in).select("shard", "a", "b", enters.alias("enters"))
    filters = _stored(_changed_filters(index.filters, changes), "line-filters")
    return LineIndex(counts.filter("n_docs > 0").drop("before"), filters, index.least)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after counting ``docs`` in; both tables are written anew to shared storage."""
    return _update(index, docs, 1)


def remove_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after counting ``docs``, which were added before, out again."""
    return _update(index, docs, -1)


def _without_first(places: DataFrame) -> DataFrame:
    """``places`` (``doc_id, mark, a, b``) without the first document of each key."""
    places = _stored(places, "frequent-line-places")
    first = places.groupBy("a", "b").agg(F.min(F.struct("doc_id", "mark")).alias("first"))
    first = first.select(F.col("a").alias("first_a"), F.col("b").alias("first_b"), "first.*").withColumnsRenamed({"doc_id": "first_id", "mark": "first_mark"})
    same_key = (F.col("a") == F.col("first_a")) & (F.col("b") == F.col("first_b"))
    return places.join(first, same_key & F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("mark") == F.col("first_mark")), "left_anti")


def drop_lines(docs: DataFrame, index: LineIndex, keep_first: bool = False) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, and struct ``lines``: ``n_lines, n_dropped, text``.

    ``text`` is what remains; ``n_lines`` counts before dropping. Lines are split at line feeds; a null
    or empty text is one empty line, which stays. Rows that share a ``doc_id``, null included, are
    judged each by its own text.

    ``keep_first`` leaves a frequent line in the document of ``docs`` with the smallest ``doc_id``, so that
    no line is lost altogether. A null id comes first; a hash of the text orders rows that share an id, and
    rows equal in both are treated alike.
    """
    spark = docs.sparkSession
    mark = {"mark": F.xxhash64("text")} if keep_first else {}
    # At most SHARDS filters of fixed size
    filters = {row["shard"]: bytes(row["filter"]) for row in index.filters.toLocalIterator()}
    maybe = distinct_keys(spark, filters)
    hits = docs.select("doc_id", *(c.alias(name) for name, c in mark.items()), F.explode(maybe(docs["text"])).alias("key")).select("doc_id", *mark, "key.a", "key.b")
    frequent = index.counts.filter(F.col("n_docs") >= index.least).select("a", "b")
    places = hits.join(frequent, ["a", "b"])
    same = F.col("doc.doc_id").eqNullSafe(F.col("of"))
    if keep_first:
        places, same = _without_first(places), same & (F.xxhash64("doc.text") == F.col("mark"))
    drops = places.groupBy(F.col("doc_id").alias("of"), *mark).agg(F.collect_set(F.struct("a", "b")).alias("keys"))
    joined = docs.select(F.struct("*").alias("doc")).join(drops, same, "left")
    remaining = F.arrow_udf(_remaining, "n_lines bigint, n_dropped bigint, text string")
    return joined.select("doc", remaining(F.col("doc.text"), F.col("keys")).alias("lines"))


def _remaining(texts: pa.Array, keys: pa.Array) -> pa.Array:
    """Each text without the lines whose keys are listed."""
    n_lines, n_dropped, kept = [], [], []
    for low, high, part in W.text_slices(texts):
        lines, filled, a, b = line_keys(part)
        listed = keys.slice(low, high - low)
        values = listed.flatten()
        salt = W.mix(np.arange(len(part), dtype=np.uint64) + np.uint64(1))
        sizes = np.nan_to_num(np.asarray(listed.value_lengths().to_numpy(zero_copy_only=False), dtype=float)).astype(np.int64)
        drop_a, drop_b = (values.field(k).to_numpy().view(np.uint64) for k in (0, 1))
        text_of = lines.text_of()
        # a and b are hashes themselves, so their sum tells keys apart as well as either
        drop = filled & np.isin((a + W.mix(b)) ^ salt[text_of], (drop_a + W.mix(drop_b)) ^ np.repeat(salt, sizes))
        n_lines.extend(np.diff(lines.first).tolist())
        n_dropped.extend(np.bincount(text_of[drop], minlength=len(part)).tolist())
        data = part.data.tobytes()
        for i in range(len(part)):
            rows = slice(lines.first[i], lines.first[i + 1])
            if not drop[rows].any():
                kept.append(data[part.starts[i] : part.starts[i + 1]])
            else:
                stay = np.flatnonzero(~drop[rows]) + lines.first[i]
                kept.append(b"\n".join(data[x:y] for x, y in zip(lines.begin[stay], lines.end[stay])))
    return pa.StructArray.from_arrays(
        [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        ["n_lines", "n_dropped", "text"],
    )
