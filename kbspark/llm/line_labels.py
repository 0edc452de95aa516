"""Quality rules: a linear-chain conditional random field labels each line as content or boilerplate.

Word-level rules reject texts outright; of the others, the share of words in content lines decides.
The chain has two states, and its emission score is linear in a few measures of a line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.llm import words as W
from kbspark.llm.samples import labelled_texts

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS = np.zeros(256, dtype=bool)
CAPITALS[0x41:0x5B] = True

RESULT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "content_share double, boilerplate_lines array<int>"
)


@dataclass
class Measures:
    """What the rules and the chain see of several texts."""

    counts: dict[str, np.ndarray]  # by text
    lines: W.Lines
    line_words: np.ndarray
    features: np.ndarray  # by line


def measure(texts: W.Texts) -> Measures:
    data, n = texts.data, len(texts)
    words, lines = W.find_words(texts), W.find_lines(texts)
    text_of = words.text_of()
    line_of = np.searchsorted(lines.begin, words.begin, side="right") - 1
    n_lines, n_words = len(lines.begin), len(words.hashes)
    line_words = np.bincount(line_of, minlength=n_lines)

    salt = W.mix(np.arange(n, dtype=np.uint64) + np.uint64(1))  # equal only within a text
    whole = W.whole_windows(words, 3)
    again = np.zeros(n_words, dtype=bool)
    again[whole] = W.occurrences((W.window_hashes(words, 3) ^ salt[text_of])[whole])[0]
    repeated = W.covered(n_words, np.flatnonzero(again), np.flatnonzero(again) + 3)
    _, later = W.occurrences(W.span_hashes(data, lines.begin, lines.end) ^ salt[lines.text_of()])
    later &= line_words > 0

    def within(flags: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[end] - total[begin]

    starts, ends = texts.starts[:-1], texts.starts[1:]
    characters = ((data & 0xC0) != 0x80) & ~W.WHITE_SPACE[data]
    symbols = SYMBOLS[data]
    line_chars = np.maximum(within(characters, lines.begin, lines.end), 1)
    line_repeated = np.bincount(line_of[repeated], minlength=n_lines)
    features = np.stack(
        [
            np.ones(n_lines),
            np.log1p(line_words) / 3,
            np.minimum(within(symbols, lines.begin, lines.end) / line_chars * 5, 1),
            np.minimum(within(CAPITALS[data], lines.begin, lines.end) / line_chars * 2, 1),
            np.minimum(within(data == 0x21, lines.begin, lines.end) / line_chars * 5, 1),
            line_repeated / np.maximum(line_words, 1),
            later.astype(float),
            (line_words == 0).astype(float),
        ],
        axis=1,
    )
    counts = {
        "n_words": np.diff(words.first),
        "word_chars": within(characters, starts, ends),
        "n_symbols": within(symbols, starts, ends),
        "n_dup_lines": np.bincount(lines.text_of()[later], minlength=n),
        "n_repeat_words": np.bincount(text_of[repeated], minlength=n),
    }
    return Measures(counts, lines, line_words, features)


@dataclass
class LineChain:
    """Weights of the chain. State 1 is content; ``step[i, j]`` is the score of going from i to j."""

    weights: np.ndarray
    step: np.ndarray

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest state of each line (Viterbi), all texts side by side; ties give content."""
        score = features @ self.weights
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = first[:-1][order], lengths[order]
        back = np.zeros((len(score), 2), dtype=np.int8)
        best = np.zeros((len(starts), 2))
        best[:, 1] = score[starts]
        active = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="left")  # texts longer than t
        for t in range(1, lengths[0]):
            k = active[t]
            options = best[:k, :, None] + self.step
            choice = (options[:, 1] >= options[:, 0]).astype(np.int8)
            at = starts[:k] + t
            back[at] = choice
            best[:k] = np.where(choice, options[:, 1], options[:, 0])
            best[:k, 1] += score[at]
        states = np.zeros(len(score), dtype=np.int8)
        states[starts + lengths - 1] = best[:, 1] >= best[:, 0]
        for t in range(lengths[0] - 1, 0, -1):
            at = starts[: active[t]] + t
            states[at - 1] = back[at, states[at]]
        return states.astype(bool)


def fit_chain(features: np.ndarray, first: np.ndarray, content: np.ndarray, steps: int = 60, rate: float = 0.2) -> LineChain:
    """Maximise the conditional likelihood of each text's line labels by gradient steps (Adam).

    ``content`` holds a label for each text, which all its lines take.
    """
    n, width = len(first) - 1, features.shape[1]
    lengths = np.diff(first)
    most = int(lengths.max())
    place = first[:-1, None] + np.arange(most)
    real = np.arange(most) < lengths[:, None]
    x = np.where(real[..., None], features[np.minimum(place, len(features) - 1)], 0)
    y = content.astype(int)
    pairs = np.maximum(lengths - 1, 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y, y), pairs)
    seen_x = (x.sum(axis=1) * y[:, None]).sum(axis=0)
    theta, m, v = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for k in range(1, steps + 1):
        emit = np.zeros((n, most, 2))
        emit[..., 1] = x @ theta[:width]
        step = theta[width:].reshape(2, 2)
        ahead, behind = np.zeros((n, most, 2)), np.zeros((n, most, 2))
        ahead[:, 0] = emit[:, 0]
        for t in range(1, most):
            ahead[:, t] = emit[:, t] + np.logaddexp(ahead[:, t - 1, :1] + step[0], ahead[:, t - 1, 1:] + step[1])
        for t in range(most - 2, -1, -1):
            after = behind[:, t + 1] + emit[:, t + 1]
            behind[:, t] = np.where(real[:, t + 1, None], np.logaddexp(after[:, :1] + step[:, 0], after[:, 1:] + step[:, 1]), 0)
        last = ahead[np.arange(n), lengths - 1]
        total = np.logaddexp(last[:, 0], last[:, 1])
        p = np.exp(ahead + behind - total[:, None, None])[..., 1] * real
        joint = ahead[:, :-1, :, None] + step + (emit + behind)[:, 1:, None, :] - total[:, None, None, None]
        expected = np.where(real[:, 1:, None, None], np.exp(np.minimum(joint, 0)), 0).sum(axis=(0, 1))
        gradient = np.concatenate([seen_x - np.einsum("ntf,nt->f", x, p), (seen - expected).ravel()]) / n - 0.001 * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta += rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return LineChain(theta[:width], theta[width:].reshape(2, 2))


#: Without labelled texts of both kinds: symbols, capitals, repeats and copies speak against a line.
DEFAULT_CHAIN = LineChain(np.array([3.0, 0.5, -6.0, -4.0, -6.0, -6.0, -3.0, 0.0]), np.array([[1.0, -1.0], [-1.0, 1.0]]))


def learn_chain(docs: DataFrame, labels: DataFrame, rows: int = 2000, most_lines: int = 60) -> LineChain:
    """Fit the chain on at most ``rows`` labelled texts (``labels``: doc_id, quality).

    The lines of a good text count as content, those of a bad one as boilerplate. Texts of more than
    ``most_lines`` lines are not learnt from. :data:`DEFAULT_CHAIN` is returned unless both kinds of
    text are there.
    """
    table = labelled_texts(docs, labels, "quality", None, rows)
    if table.num_rows == 0:
        return DEFAULT_CHAIN
    features, lengths = [], []
    for _, _, part in W.text_slices(table["text"]):
        found = measure(part)
        features.append(found.features)
        lengths.append(np.diff(found.lines.first))
    features, lengths = np.concatenate(features), np.concatenate(lengths)
    good = table["label"].to_numpy() > 0
    usable = lengths <= most_lines
    if len(np.unique(good[usable])) < 2:
        return DEFAULT_CHAIN
    kept = features[np.repeat(usable, lengths)]
    return fit_chain(kept, np.concatenate([[0], np.cumsum(lengths[usable])]), good[usable])


def line_quality(spark: SparkSession, chain: LineChain):
    """A function from a text column to a struct column with word counts and the chain's verdict.

    ``content_share`` is the share of words in lines that the chain marks as content (0 without
    words); ``boilerplate_lines`` are the numbers, from 0, of the other lines that have a word. A null
    text counts as empty.
    """
    model = spark.sparkContext.broadcast(chain)

    @F.arrow_udf(RESULT)
    def quality(texts: pa.Array) -> pa.Array:
        columns: dict[str, list] = {name: [np.zeros(0, np.int64)] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
        shares, marked, n_marked = [np.zeros(0)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, _, part in W.text_slices(texts):
            found = measure(part)
            content = model.value.decode(found.features, found.lines.first)
            text_of = found.lines.text_of()
            for name, values in found.counts.items():
                columns[name].append(values.astype(np.int64))
            good = np.bincount(text_of, weights=found.line_words * content, minlength=len(part))
            shares.append(good / np.maximum(found.counts["n_words"], 1))
            bad = np.flatnonzero(~content & (found.line_words > 0))
            marked.append((bad - found.lines.first[text_of[bad]]).astype(np.int32))
            n_marked.append(np.bincount(text_of[bad], minlength=len(part)))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(n_marked))]).astype(np.int32)
        values = [pa.array(np.concatenate(x)) for x in columns.values()]
        values += [pa.array(np.concatenate(shares)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(marked)))]
        return pa.StructArray.from_arrays(values, [*columns, "content_share", "boilerplate_lines"])

    return quality


def base_failed(found):
    """Too short, or mostly repeated three-word sequences."""
    return (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])


def keeps(found, least_content: float = 0.3):
    """Whether a text passes the word rules and enough of its words are in content lines."""
    return ~base_failed(found) & (found["content_share"] >= least_content)


def quality_report(docs: DataFrame, quality) -> DataFrame:
    """One row per document with its counts, both verdicts and the lines marked as boilerplate."""
    found = F.col("found")
    return docs.select("doc_id", quality(docs["text"]).alias("found")).select(
        "doc_id", found["n_words"].alias("n_words"), found["word_chars"].alias("word_chars"), found["n_symbols"].alias("n_symbols"),
        found["n_dup_lines"].alias("n_dup_lines"), found["n_repeat_words"].alias("n_repeat_words"),
        base_failed(found).alias("base_failed"), keeps(found).alias("kept"),
        found["content_share"].alias("content_share"), found["boilerplate_lines"].alias("boilerplate_lines"),
    )


def kept_documents(docs: DataFrame, quality) -> DataFrame:
    """The documents that pass, unchanged."""
    return docs.filter(keeps(quality(docs["text"])))
