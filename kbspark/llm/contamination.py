"""Benchmark decontamination: find test passages inside training texts.

The normalised n-grams of the benchmark items are a broadcast hash set: a benchmark is a small, fixed
reference set, and its size is checked against ``max_chars``. Every document word window is looked up
in it, and each hit is verified word by word.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.llm import words as W

RESULT = (
    "n_words bigint, n_hit bigint, items array<string>, "
    "spans array<struct<first_word: bigint, end_word: bigint>>"
)
FILTER_BITS = 20


class NgramSet:
    """The windows of all benchmark items, by length and hash, with the items they come from."""

    def __init__(self, ids: list, texts: pa.ChunkedArray, size: int):
        found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for low, _, part in W.text_slices(texts):
            words = W.find_words(part, W.LETTERS_AND_DIGITS_ONLY, lower=True)
            data = W.LOWER[part.data]
            spelled = [data[b:e].tobytes() for b, e in zip(words.begin, words.end)]
            counts = np.diff(words.first)
            for length in sorted({min(size, int(n)) for n in counts if n}):
                hashes = W.window_hashes(words, length)
                for i in np.flatnonzero(np.minimum(counts, size) == length):
                    item = ids[low + i]
                    for at in range(words.first[i], words.first[i + 1] - length + 1):
                        names = found[length][int(hashes[at])][b" ".join(spelled[at : at + length])]
                        if item is not None:
                            names.add(str(item))
        self.windows = {n: {h: {t: sorted(i) for t, i in same.items()} for h, same in by.items()} for n, by in found.items()}
        self.filters = {}
        for length, by in self.windows.items():
            self.filters[length] = np.zeros(1 << FILTER_BITS, dtype=bool)
            self.filters[length][np.fromiter(by, np.uint64, len(by)) >> np.uint64(64 - FILTER_BITS)] = True

    def scan(self, texts: W.Texts) -> tuple[W.Words, np.ndarray, list[set[str]]]:
        """The texts' words, which of them lie in a benchmark window, and the items hit by each text."""
        words = W.find_words(texts, W.LETTERS_AND_DIGITS_ONLY, lower=True)
        data, text_of = W.LOWER[texts.data], words.text_of()
        items: list[set[str]] = [set() for _ in range(len(texts))]
        starts, ends = [], []
        for length in sorted(self.windows):
            hashes = W.window_hashes(words, length)
            maybe = self.filters[length][hashes >> np.uint64(64 - FILTER_BITS)] & W.whole_windows(words, length)
            for at in np.flatnonzero(maybe):
                if (same := self.windows[length].get(int(hashes[at]))) is None:
                    continue
                text = b" ".join(data[words.begin[k] : words.end[k]].tobytes() for k in range(at, at + length))
                if text in same:
                    items[text_of[at]].update(same[text])
                    starts.append(at)
                    ends.append(at + length)
        hit = W.covered(len(words.hashes), np.array(starts, np.int64), np.array(ends, np.int64))
        return words, hit, items


def benchmark_hits(spark: SparkSession, benchmark: DataFrame, size: int = 10, max_chars: int = 100_000_000):
    """A function from a text column to a struct column with what the benchmark shares with the text.

    ``benchmark`` has ``item_id`` and ``text``. Texts are lower-cased (A-Z) and split into runs of
    ASCII letters, ASCII digits and all characters beyond ASCII. A window is ``size`` consecutive
    words of an item; an item with fewer words, but not none, is one window. The struct holds
    ``n_words``; ``n_hit``, the words inside any occurrence of a window; ``items``, the ids of the
    items with occurring windows, sorted as strings; and ``spans``, the maximal runs of hit words.

    Null and empty texts have no words and no hits, as have all texts if the benchmark is empty. Items
    that share a window are all reported; a null item id marks words as hit but names no item.
    ``ValueError`` if the benchmark has more than ``max_chars`` characters, which bounds the broadcast.
    """
    items = benchmark.select("item_id", "text")
    n_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if n_chars > max_chars:
        raise ValueError(f"the benchmark has {n_chars} characters; at most {max_chars} can be broadcast")
    table = items.toArrow()
    ngrams = spark.sparkContext.broadcast(NgramSet(table["item_id"].to_pylist(), table["text"], size))

    @F.arrow_udf(RESULT)
    def hits(texts: pa.Array) -> pa.Array:
        n_words, n_hit, names, spans, n_spans = [], [], [], [], []
        for _, _, part in W.text_slices(texts):
            words, hit, items = ngrams.value.scan(part)
            n_words.append(np.diff(words.first))
            text_of = words.text_of()
            n_hit.append(np.bincount(text_of[hit], minlength=len(part)))
            names.extend(sorted(x) for x in items)
            new_text = np.diff(text_of, prepend=-1) != 0
            begins = np.flatnonzero(hit & (new_text | ~np.roll(hit, 1)))
            ends = np.flatnonzero(hit & (np.roll(new_text, -1) | ~np.roll(hit, -1))) + 1
            offset = words.first[text_of[begins]]
            spans.append(np.stack([begins - offset, ends - offset]))
            n_spans.append(np.bincount(text_of[begins], minlength=len(part)))
        joined = np.concatenate([np.zeros((2, 0), np.int64), *spans], axis=1)
        of = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        places = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in joined], ["first_word", "end_word"])
        offsets = pa.array(np.concatenate([[0], np.cumsum(of(n_spans))]).astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(of(n_words)), pa.array(of(n_hit)), pa.array(names, pa.list_(pa.string())), pa.ListArray.from_arrays(offsets, places)],
            ["n_words", "n_hit", "items", "spans"],
        )

    return hits


def without_contaminated(docs: DataFrame, hits, text: str = "text") -> DataFrame:
    """The documents that share no window with the benchmark, unchanged."""
    return docs.filter(hits(docs[text])["n_hit"] == 0)


def contamination_report(docs: DataFrame, hits) -> DataFrame:
    """One row per document: how many of its words, and which items, the benchmark shares with it."""
    found: Column = F.col("found")
    return docs.select("doc_id", hits(docs["text"]).alias("found")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
        found["items"].alias("items"),
        found["spans"].alias("spans"),
    )
