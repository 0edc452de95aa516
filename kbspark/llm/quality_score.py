"""Quality classifier: a linear support vector machine over n-gram indicators scaled by class log-count ratios.

N-grams are runs of three bytes and runs of one to three word shapes. A word's shape says how it
starts and ends and whether it repeats one of the words just before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.llm import words as W
from kbspark.llm.samples import labelled_texts

BITS = 17
LOOK_BACK = 4


def indicators(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as (text number, hashed n-gram), in order of text."""
    data = W.LOWER[texts.data].astype(np.uint64)
    words = W.find_words(texts)
    n, text_of = len(words.hashes), words.text_of()
    found = []
    if len(data) > 2:
        grams = W.mix(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) >> np.uint64(64 - BITS)
        place = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(texts.starts))
        found.append((place[:-2] << np.uint64(BITS) | grams)[place[:-2] == place[2:]])
    if n:
        kind = np.full(256, 3, dtype=np.uint64)  # other characters
        kind[0x80:] = kind[0x61:0x7B] = 0  # letters
        kind[0x41:0x5B] = 1  # capitals
        kind[0x30:0x3A] = 2  # digits
        last = texts.data[words.end - 1]
        repeats = np.zeros(n, dtype=np.uint64)
        for back in range(1, LOOK_BACK + 1):
            repeats[back:] |= (words.hashes[back:] == words.hashes[:-back]) & (text_of[back:] == text_of[:-back])
        end = np.where(kind[last] == 3, last.astype(np.uint64), kind[last])
        shape = W.mix(end | kind[texts.data[words.begin]] << np.uint64(8) | repeats << np.uint64(10) | np.uint64(1 << 40))
        shapes = W.Words(words.begin, words.end, shape, words.first)
        for size in (1, 2, 3):
            whole = W.whole_windows(shapes, size)
            grams = W.window_hashes(shapes, size)[whole] >> np.uint64(64 - BITS)
            found.append(text_of[whole].astype(np.uint64) << np.uint64(BITS) | grams)
    keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)


@dataclass
class QualityModel:
    weights: np.ndarray  # of the n-grams, log-count ratios included
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, texts: W.Texts) -> np.ndarray:
        """The chance that each text is good."""
        text_of, grams = indicators(texts)
        total = np.bincount(text_of, weights=self.weights[grams], minlength=len(texts))
        length = np.sqrt(np.bincount(text_of, weights=self.ratios[grams] ** 2, minlength=len(texts)))
        margin = total / np.maximum(length, 1e-9) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50)))


def fit_support_vectors(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, width: int, cost: float, epochs: int) -> np.ndarray:
    """Weights of least norm and hinge loss, by coordinate descent on the dual (one variable a row).

    A row is its places and values; a row of class 1 counts as many times more as class 1 is rarer.
    """
    weights, alpha = np.zeros(width), np.zeros(len(rows))
    share = np.array([np.mean(y < 0), np.mean(y > 0)])
    most = cost * 0.5 / share[(y > 0).astype(int)]
    norms = np.array([v @ v for _, v in rows])
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            places, values = rows[i]
            slope = y[i] * (weights[places] @ values) - 1
            new = min(max(alpha[i] - slope / norms[i], 0), most[i])
            if new != alpha[i]:
                weights[places] += (new - alpha[i]) * y[i] * values
                alpha[i] = new
    return weights


def fit_quality(texts: pa.ChunkedArray, good: np.ndarray, cost: float = 1.0, epochs: int = 15) -> QualityModel:
    """Fit on texts and their labels; every fifth text is held back to turn margins into chances."""
    width = 1 << BITS
    grams: list[np.ndarray] = []
    for _, _, part in W.text_slices(texts):
        text_of, found = indicators(part)
        grams.extend(np.split(found, np.searchsorted(text_of, np.arange(1, len(part)))))
    if len(np.unique(good)) < 2:  # nothing to tell apart
        share = np.clip(good.mean(), 0.01, 0.99) if len(good) else 0.5
        return QualityModel(np.zeros(width), np.zeros(width), 0.0, 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(grams)) % 5 == 4
    if len(np.unique(good[held])) < 2 or len(np.unique(good[~held])) < 2:
        held[:] = False
    learn = np.flatnonzero(~held)
    counts = np.ones((2, width))
    for i in learn:
        counts[int(good[i]), grams[i]] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    def row(i: int) -> tuple[np.ndarray, np.ndarray]:
        values = ratios[grams[i]]
        length = np.sqrt(values @ values)
        return np.append(grams[i], width), np.append(values / max(length, 1e-9), 1.0)  # the last place is the bias

    y = np.where(good, 1.0, -1.0)
    weights = fit_support_vectors([row(i) for i in learn], y[learn], width + 1, cost, epochs)
    check = np.flatnonzero(held) if held.any() else learn
    margins = np.array([weights[p] @ v for p, v in map(row, check)])
    slope, offset = fit_chances(margins, good[check])
    return QualityModel(weights[:-1] * ratios, ratios, float(weights[-1]), slope, offset)


def fit_chances(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The logistic curve through margins and labels, by Newton steps, with softened labels."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta + np.clip(np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * theta), -2, 2)
    return float(max(theta[0], 0)), float(theta[1])


def learn_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = 6000) -> QualityModel:
    """Fit on at most ``rows`` labelled documents that meet ``learn``; see :func:`labelled_texts`.

    Without labels, or with labels of one kind only, every text gets their share of good texts.
    """
    table = labelled_texts(docs, labels, "quality", learn, rows)
    return fit_quality(table["text"], table["label"].to_numpy() > 0)


def text_score(spark: SparkSession, model):
    """A function from a text column to the model's score; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(part) for _, _, part in W.text_slices(texts))]))

    return score


def score_report(docs: DataFrame, score, held_out: Column, threshold: float) -> DataFrame:
    """One row per document: its score, whether its label was held out, and the class by ``threshold``."""
    return docs.select("doc_id", held_out.alias("held_out"), score(docs["text"]).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
