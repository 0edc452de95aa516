"""Whiten embeddings: turn them to their leading components and scale each component to variance one.

Vectors are first rounded down to whole multiples of ``1 / scale``, so that their sums and products are exact
however Spark deals out the rows. Each different rounded vector counts once in the statistics. What reaches
the driver is as large as the covariance matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.llm.spectrum import leading_pairs
from kbspark.session import new_work_dir

LOW_BITS = 32  # sums travel as two numbers, the lower of 32 bits
LARGEST = 1 << 31  # of a rounded entry
OUT = "id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


@dataclass
class Whitening:
    """``n`` different vectors with sums ``total``; components are the rows of ``vectors``."""

    n: int
    total: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([t / self.n for t in self.total])
        return (x - mean) @ self.vectors.T / np.sqrt(self.values)


def _rounded(vectors: pa.Array, scale: int, size: int) -> np.ndarray:
    x = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).reshape(-1, size)
    if x.size and np.abs(x).max() >= LARGEST:
        raise ValueError(f"entries must lie within {LARGEST // scale} of zero")
    return x.astype(np.int64)


def _packed(scale: int, size: int):
    """Rounded vectors in as few bytes an entry as each vector needs; equal vectors have equal bytes."""

    def pack(vectors: pa.Array) -> pa.Array:
        x = _rounded(vectors, scale, size)
        largest = np.maximum(x.max(axis=1), ~x.min(axis=1)) if x.size else np.zeros(len(x), np.int64)
        kinds = np.searchsorted([1 << 7, 1 << 15], largest, side="right")
        return pa.array([row.astype(("i1", "<i2", "<i4")[kind]).tobytes() for row, kind in zip(x, kinds)], pa.binary())

    return F.arrow_udf(pack, "binary")


def _unpacked(batch: pa.RecordBatch, size: int) -> np.ndarray:
    kinds = {size: "i1", 2 * size: "<i2", 4 * size: "<i4"}
    return np.array([np.frombuffer(x, kinds[len(x)]) for x in batch.column("x").to_pylist()], np.int64).reshape(-1, size)


def _moments(fit: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors, their sums, and the sums of all products of two entries, exactly."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.zeros((2, size + 1, size + 1), np.int64)
        for batch in batches:
            x = _unpacked(batch, size)
            x = np.hstack([np.ones((len(x), 1), np.int64), x])  # the first row of the products then holds count and sums
            largest = max(1, int(np.abs(x).max(initial=0)) ** 2)
            step = max(1, (1 << 62) // largest)
            kind = float if len(x) * largest < 1 << 53 else np.int64  # whole numbers below 2**53 are exact as floats, and faster
            for k in range(0, len(x), step):
                part = x[k : k + step].astype(kind)
                products = (part.T @ part).astype(np.int64)
                low += products & ((1 << LOW_BITS) - 1)
                high += products >> LOW_BITS
        rows = pa.array(range(size + 1), pa.int32())
        yield pa.RecordBatch.from_arrays([rows, *(pa.array(list(part), pa.list_(pa.int64())) for part in (low, high))], ["row", "low", "high"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, row in enumerate(batch.column("row").to_pylist()):
                sums[row] = sums.get(row, 0) + np.stack([batch.column(name)[k].values.to_numpy() for name in ("low", "high")])
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), *(pa.array([x[k] for x in sums.values()], pa.list_(pa.int64())) for k in (0, 1))], ["row", "low", "high"])

    kind = "row int, low array<bigint>, high array<bigint>"
    rows = fit.mapInArrow(partial, kind).repartition("row").mapInArrow(total, kind).toArrow().sort_by("row").to_pylist()
    if not rows:
        return 0, [0] * size, np.zeros((size, size), object)
    products = np.array([[low + (high << LOW_BITS) for low, high in zip(row["low"], row["high"])] for row in rows], object)
    return products[0, 0], products[0, 1:].tolist(), products[1:, 1:]


def _identity_error(fit: DataFrame, model: Whitening, size: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = model.apply(_unpacked(batch, size))
            if len(w):
                mean = w.mean(axis=0)
                spread = (w - mean).T @ (w - mean)
                yield pa.RecordBatch.from_arrays([pa.array([len(w)]), pa.array([mean]), pa.array([spread.ravel()])], ["n", "mean", "spread"])

    n, k = 0, len(model.values)
    mean, spread = np.zeros(k), np.zeros((k, k))
    # One row of k * k numbers for each batch of thousands of vectors
    for row in fit.mapInArrow(partial, "n bigint, mean array<double>, spread array<double>").toLocalIterator():
        apart, both = np.array(row["mean"]) - mean, n + row["n"]
        spread += np.reshape(row["spread"], (k, k)) + np.outer(apart, apart) * n * row["n"] / both
        mean, n = mean + apart * row["n"] / both, both
    return float(np.abs(spread / n - np.eye(k)).max())


def usable_vectors(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector has finite entries only, and its size.

    Vectors of another size than most are left out; of equally frequent sizes the larger one counts.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    usable = df.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    usual = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 1
    return usable.filter(F.size(vector) == size), size


def fit_whitening(df: DataFrame, vector: str, size: int, components: int = 4, scale: int = 256) -> Whitening | None:
    """Learn the leading components from the vectors of ``df``; None if all rounded vectors are equal."""
    path = new_work_dir(df.sparkSession, "different-vectors")
    df.select(_packed(scale, size)(vector).alias("x")).distinct().write.parquet(path)
    fit = df.sparkSession.read.schema("x binary").parquet(path)
    n, total, products = _moments(fit, size)
    if n < 2:
        return None
    centred = n * products - np.outer(np.array(total, object), np.array(total, object))  # exact, n**2 times the covariance
    covariance = np.array([[x / (n * n) for x in row] for row in centred])
    values, vectors = leading_pairs(covariance, components)
    model = Whitening(n, total, values, vectors, float(np.trace(covariance)))
    model.identity_error = _identity_error(fit, model, size)
    return model


def whiten(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """One row for each vector and leading component, numbered from 1 by falling variance.

    ``whitened`` is the centred, rounded vector on the component, divided by its standard deviation;
    ``explained`` the component's share of all variance; ``n`` the number of different rounded vectors;
    ``deviation`` the exact sum of squares of n times the vector's distance from their mean;
    ``identity_error`` how far the whitened vectors' covariance is from the identity.

    Rows with a null vector, or one with null, infinite or NaN entries, are left out, as are vectors of
    another size than most. Repeated rows and null ids keep their rows. Components without variance are not
    returned: none is if all vectors are equal, or the table is empty.
    """
    usable, size = usable_vectors(df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).alias("vector")), "vector")
    model = fit_whitening(usable, "vector", size, components, scale)
    if model is None:
        return df.sparkSession.createDataFrame([], OUT).withColumnRenamed("id", id_column)
    n, total, k = model.n, model.total, len(model.values)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rounded(batch.column("vector"), scale, size)
            largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, total))
            kind = np.int64 if size * largest**2 < 1 << 63 else object
            apart = n * x.astype(kind) - np.array(total, kind)
            deviation = pa.array((apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0)) if kind is object else pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(rows), n)),
                    deviation.take(pa.array(rows)), pa.array(model.apply(x).ravel()), pa.array(np.tile(model.values / model.trace, len(x))),
                    pa.array(np.full(len(rows), model.identity_error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(apply, OUT).withColumnRenamed("id", id_column)
