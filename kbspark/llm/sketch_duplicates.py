"""Near duplicates by SetSketch: band the registers, estimate similarities jointly, then verify on full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.llm import words as W
from kbspark.llm.links import components, families, links_within, stored
from kbspark.llm.near_duplicates import shingle_sets
from kbspark.llm.set_sketch import maybe_similar, set_registers
from kbspark.operators.prefilter import likely_matches

BANDS, BAND_SIZE = 32, 4  # sets that are 0.8 similar share no band once in 30 million pairs
PAIRS_AT_ONCE = 1 << 14
SKETCH = "doc_id bigint, n bigint, set_1 bigint, set_2 bigint, registers binary"


def document_sketches(docs: DataFrame, size: int) -> DataFrame:
    """Each document's number of different shingles ``n``, a 128-bit hash of their set, and its registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in W.text_slices(batch.column("text")):
                keys, first = shingle_sets(texts, size)
                n = np.diff(first)
                total = lambda x: np.diff(np.append(np.uint64(0), np.cumsum(x))[first]).view(np.int64)
                registers = set_registers(keys, first, BANDS * BAND_SIZE)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(n), pa.array(total(W.mix(keys))), pa.array(total(W.mix(~keys))), pa.array(list(map(bytes, registers)), pa.binary())],
                    ["doc_id", "n", "set_1", "set_2", "registers"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sketch, SKETCH)


def _band_keys(registers: pa.Array) -> pa.Array:
    rows = np.frombuffer(b"".join(registers.to_pylist()), "<u4").reshape(len(registers), BANDS)
    keys = W.mix(rows.astype(np.uint64) + (np.arange(BANDS, dtype=np.uint64) << np.uint64(32)))
    return pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))


def _likely_in_cells(least: float):
    """Pairs that may be similar: a set that asks, and one of the same cell that does not and has another label."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = []
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cell == cell[-1], True)) if len(cell) else 0  # where the last cell begins
            if last or (held and held[-1].column("cell")[0].as_py() != cell[0]):
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cells(batches):
            cell, ids, labels, sizes, asks = (table[name].to_numpy() for name in ("cell", "id", "label", "n", "asks"))
            registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(len(ids), -1)
            cuts = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for begin, end in zip(cuts, cuts[1:]):
                middle = begin + int(asks[begin:end].sum())
                for k in range(begin, middle):
                    others = np.arange(middle, end)
                    others = others[(labels[middle:end] != labels[k]) & (np.minimum(sizes[middle:end], sizes[k]) >= least * np.maximum(sizes[middle:end], sizes[k]))]
                    b.append(others)
                    a.append(np.full(len(others), k))
            a, b = np.concatenate(a), np.concatenate(b)
            for low in range(0, len(a), PAIRS_AT_ONCE):
                x, y = a[low : low + PAIRS_AT_ONCE], b[low : low + PAIRS_AT_ONCE]
                good = maybe_similar(registers[x], registers[y], sizes[x], sizes[y], least)
                x, y = ids[x[good]], ids[y[good]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

    return search


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in W.text_slices(batch.column("text")):
                keys, first = shingle_sets(texts, size)
                tokens = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), pa.array(np.diff(first)), tokens], ["id", "n", "tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sets, "id bigint, n bigint, tokens array<bigint>")


def sketch_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of each document.

    Texts are lower-cased (A-Z) and split at white space; a document's set holds its different runs of
    ``size`` words, or all its words if they are fewer. Documents link when their common shingles are at least
    ``percent`` (80 or more) in 100 of all shingles of both. ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the document that has it. Null, empty and blank texts link with nothing. Rows
    that share an id are one document with several texts, but keep a row each; a row without an id has no
    component and is kept.
    """
    if percent < 80:
        raise ValueError("the bands find similarities of 80 in 100 or more")
    sketches = stored(document_sketches(docs, size), "sketches")
    some = sketches.filter("n > 0 AND doc_id IS NOT NULL")
    # Equal sets are one class, named after its smallest id, so that only different texts are compared.
    classes = stored(some.groupBy("n", "set_1", "set_2").agg(F.min("doc_id").alias("id"), F.first("registers").alias("registers")), "sketch-classes")
    copies = some.join(classes.select("n", "set_1", "set_2", "id").hint("merge"), ["n", "set_1", "set_2"]).filter("doc_id > id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))

    def likely(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        registers = lambda x: np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1)
        return pa.array(maybe_similar(registers(a), registers(b), n_a.to_numpy(), n_b.to_numpy(), percent / 100))

    def compare(pairs: DataFrame) -> DataFrame:
        side = lambda name: classes.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("registers").alias(f"registers_{name}")).hint("merge")
        alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
        both = pairs.join(side("a").drop("registers_a"), "a").join(side("b"), "b").filter(alike).drop("n_a").join(side("a"), "a")
        return both.filter(F.arrow_udf(likely, "boolean")("registers_a", "registers_b", "n_a", "n_b")).select("a", "b").distinct()

    def search(groups: DataFrame) -> DataFrame:
        found = groups.join(classes.select("id", "n", "registers").hint("merge"), "id")
        return found.repartition("cell").sortWithinPartitions("cell", F.desc("asks")).mapInArrow(_likely_in_cells(percent / 100), "a bigint, b bigint")

    entries = classes.select(F.explode(F.arrow_udf(_band_keys, "array<bigint>")("registers")).alias("key"), "id")
    family = stored(families(entries, compare, search), "families")
    sets = _sets(likely_matches(docs, "doc_id", family.select("id")), size).join(family.hint("merge"), "id")
    found = components(copies.union(links_within(sets, percent))).withColumnRenamed("id", "of").hint("merge")
    component = F.coalesce("component", "doc_id")
    kept = F.col("doc_id").isNull() | (component == F.col("doc_id"))
    return sketches.select("doc_id", "n").join(found, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), kept.alias("kept")
    )
