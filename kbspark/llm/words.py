"""Words, lines and their hashes, computed on Arrow text buffers with NumPy.

Everything here works on the UTF-8 bytes of a whole Arrow batch at once, so no Python string is made
per word. Separators are ASCII, hence byte offsets never cut a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes handled at once: the uint64 work arrays take about 60 times this.
SLICE_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LETTERS_AND_DIGITS_ONLY = np.zeros(256, dtype=bool)  # ASCII other than letters and digits separates
LETTERS_AND_DIGITS_ONLY[:0x80] = True
LETTERS_AND_DIGITS_ONLY[0x30:0x3A] = False
LETTERS_AND_DIGITS_ONLY[0x61:0x7B] = False
LETTERS_AND_DIGITS_ONLY[0x41:0x5B] = True  # texts are lower-cased first

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` modulo 2**64."""
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Texts:
    """The bytes of consecutive texts: text ``i`` is ``data[starts[i]:starts[i + 1]]``."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """Words of several texts: byte spans, 64-bit hashes, and the first word of each text."""

    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more than texts

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into runs ``(from, to, texts)`` of about ``limit`` bytes; nulls are empty.

    A text is never cut: one longer than ``limit`` is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, high, Texts(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def find_words(texts: Texts, separators: np.ndarray = WHITE_SPACE, lower: bool = False, seed: int = 0) -> Words:
    """Split texts into maximal runs of bytes that are not separators, and hash each run.

    ``lower`` turns A-Z into a-z before splitting and hashing. Equal words have equal hashes for the
    same ``seed``.
    """
    data = LOWER[texts.data] if lower else texts.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=inside[1:-1])
    starts_word = inside[1:-1] & ~inside[:-2]
    ends_word = inside[1:-1] & ~inside[2:]
    if len(data):  # words do not run on from one text into the next
        cut = texts.starts[1:-1]
        cut = cut[(cut > 0) & (cut < len(data))]
        starts_word[cut] = inside[1:-1][cut]
        ends_word[cut - 1] = inside[1:-1][cut - 1]
    begin = np.flatnonzero(starts_word)
    end = np.flatnonzero(ends_word) + 1
    hashes = span_hashes(data, begin, end, seed)
    return Words(begin, end, hashes, np.searchsorted(begin, texts.starts))


def window_hashes(words: Words, size: int) -> np.ndarray:
    """The hash of the ``size`` consecutive words from each word on.

    Only windows inside one text count; see :func:`whole_windows`.
    """
    n = len(words.hashes)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        out[: n - k] = out[: n - k] * BASE + words.hashes[k:]
    return mix(out)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """For each word, whether ``size`` words of its text start there."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(len(words.hashes)) + size <= last


@dataclass
class Lines:
    """Lines of several texts, split at line feeds: byte spans and the first line of each text.

    A text without a line feed, an empty one included, is one line.
    """

    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray  # one more than texts

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_lines(texts: Texts) -> Lines:
    feeds = np.flatnonzero(texts.data == 0x0A)
    begin = np.sort(np.concatenate([texts.starts[:-1], feeds + 1]), kind="stable")
    end = np.sort(np.concatenate([feeds, texts.starts[1:]]), kind="stable")
    before = np.searchsorted(feeds, texts.starts)  # line feeds before each text
    return Lines(begin, end, before + np.arange(len(texts.starts)))


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[begin:end]``.

    It is the sum of byte value * BASE**position, shifted back to position 0, so one running sum
    serves all spans.
    """
    value = mix(np.arange(256, dtype=np.uint64) + np.uint64(0x1234567 + seed))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(value[data] * powers(BASE, len(data))[:-1], out=total[1:])
    hashes = (total[end] - total[begin]) * powers(BASE_INVERSE, len(data))[begin]
    return mix(hashes + (end - begin).astype(np.uint64))


def occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs elsewhere too, and whether an equal one stands before it."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    later = np.zeros(len(keys), dtype=bool)
    again[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return again, later


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the spans ``[start, end)``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0
