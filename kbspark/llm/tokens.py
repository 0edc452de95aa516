"""Token ids of whole texts, with each distinct word encoded once per worker.

A byte-level BPE splits a text before it merges, and never joins a word with the white space after it.
So a text can be cut before white space and its parts encoded alone; equal parts have equal ids.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from kbspark.llm import words as W

SLOT_BITS = 20
PLACES = 1 << SLOT_BITS  # first places for remembered parts; there are as many second places
MAX_IDS = 8_000_000  # ids remembered by a worker; the memory starts afresh beyond that


class PartEncoder:
    """Encodes texts part by part. ``path`` is a tokenizer file that splits before white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = {i: len(t.content.encode()) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # one character stands for each byte
        for spelled, i in vocabulary.items():
            self.n_bytes[i] = special.get(i, len(spelled))
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(2 * PLACES, np.uint64)  # hash of the part in each place
        self.starts = np.zeros(2 * PLACES, np.int64)  # of its ids in ``ids``
        self.sizes = np.zeros(2 * PLACES, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _parts(self, texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Where parts begin and end. A part may only end after a character that is surely not white
        space: a printable ASCII one, or a Latin letter that UTF-8 starts with C3."""
        data = texts.data
        solid = (data > 0x20) & (data < 0x7F)
        solid[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = W.WHITE_SPACE[data[1:]] & solid[:-1]
        begins[texts.starts] = True
        begins[len(data)] = False
        begin = np.flatnonzero(begins)
        return begin, np.append(begin[1:], len(data)) if len(begin) else begin

    def _encode(self, spelled: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some strings, and their number for each string."""
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_joined(self, joined: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encode`, for parts that follow each other in ``joined`` and end at ``ends``."""
        ids, _ = self._encode([joined.decode()])
        reached = np.cumsum(self.n_bytes[ids])
        last = np.searchsorted(reached, ends)
        if len(ends) and (last[-1] >= len(ids) or (reached[last] != ends).any()):  # the tokenizer alters texts
            return self._encode([joined[a:b].decode() for a, b in zip([0, *ends[:-1]], ends)])
        return ids, np.diff(last, prepend=-1)

    def _encode_new(self, texts: W.Texts, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add the ids of parts to ``self.ids``; return where they start there, and their number.

        Parts from within texts are encoded as one string, which is much faster than one by one.
        """
        outer = np.isin(begin, texts.starts) | np.isin(end, texts.starts)
        inner = ~outer
        sizes = (end - begin)[inner]
        ends = np.cumsum(sizes)
        joined = texts.data[np.repeat(begin[inner] - ends + sizes, sizes) + np.arange(sizes.sum())]
        inner_ids, inner_sizes = self._encode_joined(joined.tobytes(), ends)
        outer_ids, outer_sizes = self._encode([texts.data[a:b].tobytes().decode() for a, b in zip(begin[outer], end[outer])])
        found = np.concatenate([inner_sizes, outer_sizes])
        order = np.concatenate([np.flatnonzero(inner), np.flatnonzero(outer)])
        n_ids, starts = np.zeros((2, len(begin)), np.int64)
        n_ids[order], starts[order] = found, len(self.ids) + np.cumsum(found) - found
        self.ids = np.concatenate([self.ids, inner_ids, outer_ids])
        return starts, n_ids

    def _places(self, hashes: np.ndarray, usable) -> np.ndarray:
        """The first place of each part if ``usable(its content, hash)``, else its second place."""
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        other = np.flatnonzero(~usable(self.known[place], hashes))
        place[other] = PLACES + (hashes[other] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        return place

    def _remember(self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Early parts, the frequent ones among them, keep their first place; later ones replace each other in second places."""
        place, kept = np.unique(self._places(hashes, lambda known, _: known == 0), return_index=True)
        self.known[place], self.starts[place], self.sizes[place] = hashes[kept], starts[kept], sizes[kept]

    def _look_up(self, texts: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where parts begin, and where their ids start in ``self.ids`` and how many they are."""
        if len(self.ids) > MAX_IDS:
            self._forget()
        begin, end = self._parts(texts)
        hashes = W.span_hashes(texts.data, begin, end)
        place = self._places(hashes, np.equal)
        starts, sizes = self.starts[place], self.sizes[place]
        missing = np.flatnonzero(self.known[place] != hashes)
        if len(missing):
            _, first, of = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            new_starts, new_sizes = self._encode_new(texts, begin[new], end[new])
            starts[missing], sizes[missing] = new_starts[of], new_sizes[of]
            self._remember(hashes[new], new_starts, new_sizes)
        return begin, starts, sizes

    def count(self, texts: W.Texts) -> np.ndarray:
        """The number of ids of each text."""
        begin, _, sizes = self._look_up(texts)
        total = np.concatenate([[0], np.cumsum(sizes)])
        return np.diff(total[np.searchsorted(begin, texts.starts)])

    def encode(self, texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and their number for each text."""
        begin, starts, sizes = self._look_up(texts)
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(begin, texts.starts)])


_encoders: dict[str, PartEncoder] = {}


def part_encoder(path: str) -> PartEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = PartEncoder(path)
    return _encoders[path]
