"""Toxicity: gradient-boosted trees over a few dense measures of a text, with isotonic calibration.

The lexicon is learnt: words, and beginnings of words for languages that inflect, that occur in many
toxic texts and hardly elsewhere. Digits and signs that stand for letters are read as those letters.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kbspark.llm import words as W
from kbspark.llm.samples import labelled_texts

#: Signs read as the letters they stand for.
STANDS_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: "You" and its forms in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted tus vosotros".split()
PREFIXES = (4, 5, 6, 7, 8)  # bytes
NEAR = 5  # words

READ_AS = W.LOWER.copy()
for sign, letter in STANDS_FOR.items():
    READ_AS[ord(sign)] = ord(letter)
NOT_LETTERS = np.ones(256, dtype=bool)
NOT_LETTERS[0x61:0x7B] = NOT_LETTERS[0x80:] = False
LETTER = ~NOT_LETTERS
LETTER[0x41:0x5B] = True


@dataclass
class Tree:
    """A binary tree in arrays: node i splits at ``feature[i] <= limit[i]`` into 2i+1 and 2i+2."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while len(self.feature) > node.max(initial=0) and (self.feature[node] >= 0).any():
            inner = self.feature[node] >= 0
            right = x[rows, np.maximum(self.feature[node], 0)] > self.limit[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        return self.value[node]


def fit_tree(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int, least: float = 5.0) -> Tree:
    """The splits with the largest second-order gain, down to ``depth``."""
    size = 2 ** (depth + 1) - 1
    tree = Tree(np.full(size, -1), np.zeros(size), np.zeros(size))
    rows_of = {0: np.arange(len(x))}
    for node in range(size):
        if (rows := rows_of.pop(node, None)) is None:
            continue
        g, h = gradient[rows], hessian[rows]
        tree.value[node] = g.sum() / (h.sum() + 1)
        if 2 * node + 2 >= size or len(rows) < 2 * least:
            continue
        best = 1e-6
        for f in range(x.shape[1]):
            order = np.argsort(x[rows, f], kind="stable")
            values = x[rows, f][order]
            left_g, left_h = np.cumsum(g[order])[:-1], np.cumsum(h[order])[:-1]
            gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - g.sum() ** 2 / (h.sum() + 1)
            place = np.arange(1, len(rows))
            gain[(values[1:] == values[:-1]) | (place < least) | (len(rows) - place < least)] = 0
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                best, tree.feature[node], tree.limit[node] = gain[k], f, (values[k] + values[k + 1]) / 2
        if tree.feature[node] >= 0:
            right = x[rows, tree.feature[node]] > tree.limit[node]
            rows_of[2 * node + 1], rows_of[2 * node + 2] = rows[~right], rows[right]
    return tree


def isotonic(margins: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing steps nearest to ``y`` over ``margins`` (pool adjacent violators)."""
    places, of = np.unique(margins, return_inverse=True)
    pools: list[list[float]] = []  # first margin, sum, count
    for at, total, count in zip(places, np.bincount(of, weights=y), np.bincount(of)):
        pools.append([at, total, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, total, count = pools.pop()
            pools[-1][1] += total
            pools[-1][2] += count
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


@dataclass
class ToxicityModel:
    lexicon: np.ndarray  # sorted hashes of words and beginnings
    trees: list[Tree] = field(default_factory=list)
    steps: np.ndarray = field(default_factory=lambda: np.array([0.0]))
    chances: np.ndarray = field(default_factory=lambda: np.array([0.0]))

    def score(self, texts: W.Texts) -> np.ndarray:
        """The chance that each text is toxic."""
        margin = self.margins(dense_features(texts, self.lexicon))
        return self.chances[np.maximum(np.searchsorted(self.steps, margin, side="right") - 1, 0)]

    def margins(self, x: np.ndarray) -> np.ndarray:
        return np.sum([np.zeros(len(x)), *(tree.predict(x) for tree in self.trees)], axis=0)


def read_words(texts: W.Texts) -> tuple[W.Texts, W.Words]:
    """Runs of letters, read without regard to case and with signs taken for letters inside words."""
    data = texts.data
    beside = np.zeros(len(data) + 2, dtype=bool)
    beside[1:-1] = LETTER[data]
    read = np.where(beside[:-2] & beside[2:], READ_AS[data], W.LOWER[data])
    same = W.Texts(read, texts.starts)
    return same, W.find_words(same, NOT_LETTERS)


def dense_features(texts: W.Texts, lexicon: np.ndarray) -> np.ndarray:
    """Lexicon density and count, second-person words and their nearness to lexicon words, capitals,
    punctuation, signs inside words, and length."""
    read, words = read_words(texts)
    n, text_of = len(texts), words.text_of()
    known = np.isin(words.hashes, lexicon)
    for size in PREFIXES:
        longer = words.end - words.begin > size
        known[longer] |= np.isin(W.span_hashes(read.data, words.begin[longer], words.begin[longer] + size), lexicon)
    person = np.isin(words.hashes, word_hashes([w.encode() for w in SECOND_PERSON]))
    around = W.covered(len(known), np.maximum(np.flatnonzero(person) - NEAR, 0), np.minimum(np.flatnonzero(person) + NEAR + 1, len(known)))
    per_text = lambda flags: np.bincount(text_of[flags], minlength=n)

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(total[texts.starts]) / np.maximum(np.diff(texts.starts), 1)

    data, n_words = texts.data, np.maximum(np.diff(words.first), 1)
    hidden = (read.data != W.LOWER[data]).astype(np.int64)
    return np.stack(
        [
            per_text(known) / n_words, per_text(known), per_text(person) / n_words, per_text(known & around) / n_words,
            share((data >= 0x41) & (data < 0x5B)), share((data == 0x21) | (data == 0x3F)), share(hidden), np.log1p(n_words),
        ],
        axis=1,
    )


def word_hashes(words: list[bytes]) -> np.ndarray:
    ends = np.cumsum([0, *map(len, words)])
    return np.sort(W.span_hashes(np.frombuffer(b"".join(words), np.uint8), ends[:-1], ends[1:]))


def learn_lexicon(texts: pa.ChunkedArray, toxic: np.ndarray, share: float = 0.02, ratio: float = 12.0, most: int = 2000) -> np.ndarray:
    """Words and beginnings in at least ``share`` of toxic texts and ``ratio`` times as often as elsewhere."""
    counts = (Counter(), Counter())
    for low, _, part in W.text_slices(texts):
        read, words = read_words(part)
        spelled = read.data.tobytes()
        for i in range(len(part)):
            found = {spelled[b:e] for b, e in zip(words.begin[words.first[i] : words.first[i + 1]], words.end[words.first[i] : words.first[i + 1]])}
            found |= {w[:size] for w in found for size in PREFIXES if len(w) > size}
            counts[int(toxic[low + i])].update(found)
    n1, n0 = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    good = [(c, w) for w, c in counts[1].items() if c >= max(share * n1, 3) and (c + 0.5) / n1 >= ratio * (counts[0][w] + 0.5) / n0]
    return word_hashes([w for _, w in sorted(good, reverse=True)[:most]])


def fit_toxicity(texts: pa.ChunkedArray, toxic: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2) -> ToxicityModel:
    """Boost trees on the logistic loss; every third text is held back for calibration."""
    if len(np.unique(toxic)) < 2:  # nothing to tell apart
        return ToxicityModel(np.zeros(0, np.uint64), chances=np.array([toxic.mean() if len(toxic) else 0.0]))
    held = np.arange(len(toxic)) % 3 == 2
    if len(np.unique(toxic[held])) < 2 or len(np.unique(toxic[~held])) < 2:
        held[:] = False
    model = ToxicityModel(learn_lexicon(texts.filter(pa.array(~held)), toxic[~held]))
    x = np.concatenate([dense_features(part, model.lexicon) for _, _, part in W.text_slices(texts)])
    margin, y = np.full(np.sum(~held), 0.0), toxic[~held].astype(float)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        tree = fit_tree(x[~held], y - p, p * (1 - p), depth)
        tree.value *= rate
        model.trees.append(tree)
        margin += tree.predict(x[~held])
    check = held if held.any() else ~held
    model.steps, model.chances = isotonic(model.margins(x[check]), toxic[check].astype(float))
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = 8000) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents that meet ``learn``.

    Without labels, or with labels of one kind only, every text gets their share of toxic texts.
    """
    table = labelled_texts(docs, labels, "toxic", learn, rows)
    return fit_toxicity(table["text"], table["label"].to_numpy() > 0)
