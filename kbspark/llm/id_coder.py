"""A range coder for token ids with an adaptive mix of order-0, order-1 and order-2 predictions.

Ids are cut into blocks that are coded independently, each with a checksum, so a damaged block
spoils no other and all blocks of a run are coded side by side with NumPy.

In each block, the id that followed the last two ids before (order 2) and the id that followed the last
id before (order 1) are candidates. How often such candidates were right, by how often they were
confirmed, sets their shares of the range. The rest goes to all ids by how often they occur in the run
(order 0); these counts lie in front of the blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

BLOCK = 512  # ids
MAX_ID = 65535
MAGIC = b"IDC2"
HEAD = struct.Struct("<4sIQII")  # magic, ids in a block, ids, bytes of the counts and their crc32

U = np.uint64
TOTAL_BITS, SLOT_BITS = 32, 20
SHARES = 1 << (TOTAL_BITS - SLOT_BITS)
LEAST = U(1 << 40)  # the range stays above the total
TOP = U(1 << 48)
TOP_SHIFT = U(48)
PLACE_BITS = 9  # places for the contexts of an order
MOST_CONFIRMED = 7


def _slots(ids: np.ndarray) -> np.ndarray:
    """2**SLOT_BITS slots dealt to the ids by their counts, at least one to each that occurs."""
    counts = np.bincount(ids)
    seen = np.count_nonzero(counts)
    slots = (counts > 0) + counts * ((1 << SLOT_BITS) - seen) // len(ids)
    slots[np.argmax(slots)] += (1 << SLOT_BITS) - slots.sum()
    return slots.astype(np.uint32)


class _Model:
    """Predictions for the next id of each of ``n`` blocks. Pairs of rows are for order 1 and order 2."""

    def __init__(self, n: int, slots: np.ndarray):
        pairs = np.arange(2 * n).reshape(2, n)
        self.tables, self.known = pairs << PLACE_BITS, np.zeros(2 * n << PLACE_BITS, np.int32)  # id * 8 + times confirmed
        self.rates, self.right = pairs * (MOST_CONFIRMED + 1), np.full(2 * n * (MOST_CONFIRMED + 1), 1 << 13, np.int32)  # of 2**16
        self.at, self.last = self.tables, np.zeros(n, np.int64)
        self.widths, self.begins = slots, np.cumsum(slots, dtype=np.uint32) - slots
        self.id_at = None

    def predict(self) -> None:
        self.entry = self.known.take(self.at)
        self.guess = self.entry >> 3
        self.rate = self.rates + (self.entry & MOST_CONFIRMED)
        self.chance = self.right.take(self.rate)
        two = (self.chance[1] * (SHARES - 96) >> 16) + 1
        both = two + ((SHARES - 8 - two) * self.chance[0] >> 16) + 1
        self.two, self.both = two.astype(np.uint32) << SLOT_BITS, both.astype(np.uint32) << SLOT_BITS
        self.rest = (SHARES - both).astype(np.uint32)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id in the total of 2**TOTAL_BITS."""
        self.hit = self.guess == ids
        is_one, is_two = self.hit
        start = np.where(is_one, self.two, self.both + self.rest * self.begins.take(ids))
        width = np.where(is_one, self.both - self.two, self.rest * self.widths.take(ids))
        return np.where(is_two, 0, start).astype(U), np.where(is_two, self.two, width).astype(U)

    def find(self, place: np.ndarray) -> np.ndarray:
        """The id whose interval holds ``place``."""
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(len(self.widths), dtype=np.uint16), self.widths)
        inner = np.maximum(place, self.both) - self.both
        ids = self.id_at.take((inner / self.rest).astype(np.int64))  # exact: both have at most 32 bits
        return np.where(place < self.two, self.guess[1], np.where(place < self.both, self.guess[0], ids))

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids last given to :meth:`interval`."""
        self.right[self.rate] = self.chance - (self.chance >> 5) + self.hit * np.int32(2047)
        self.known[self.at] = np.where(self.hit, np.minimum(self.entry + 1, self.entry | MOST_CONFIRMED), ids << 3)
        contexts = np.stack([ids, (ids * 0x9E3779B1 + self.last * 0x85EBCA6B) >> 12])
        self.at = self.tables + (contexts & ((1 << PLACE_BITS) - 1))
        self.last = ids


def _settled(low: np.ndarray, width: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shift out the top 16 bits of ``low`` where they are final: yields those blocks and their ``low`` before.

    Cuts the width of blocks that would stay undecided too long.
    """
    at, some_low, some_width = None, low, width
    while True:
        same = (some_low ^ (some_low + some_width)) < TOP
        out = np.flatnonzero(same | (some_width < LEAST))
        if not len(out):
            return
        at = out if at is None else at[out]
        some_low, some_width, same = some_low.take(out), some_width.take(out), same.take(out)
        if not same.all():
            some_width = np.where(same, some_width, (~some_low + U(1)) & (LEAST - U(1)))
        yield at, some_low
        some_low, some_width = some_low << U(16), some_width << U(16)
        low[at], width[at] = some_low, some_width


def encode_ids(ids: np.ndarray) -> bytes:
    """Code ids from 0 to 65535."""
    if len(ids) and int(ids.max()) > MAX_ID:
        raise ValueError(f"ids go up to {MAX_ID}")
    n = -(-len(ids) // BLOCK)
    if n == 0:
        return HEAD.pack(MAGIC, BLOCK, 0, 0, 0)
    slots = _slots(ids)
    counts = zlib.compress(slots.astype("<u4").tobytes(), 1)
    head = HEAD.pack(MAGIC, BLOCK, len(ids), len(counts), zlib.crc32(counts)) + counts
    grid = np.full(n * BLOCK, ids[-1], np.int64)  # what fills the last block must have slots
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(n, BLOCK).T)
    checks = np.array([zlib.crc32(ids[k : k + BLOCK].astype("<u4").tobytes()) for k in range(0, len(ids), BLOCK)], "<u4")
    low, width, sizes = np.zeros(n, U), np.full(n, ~U(0)), np.zeros(n, np.int64)
    out = np.zeros((n, 2 * BLOCK + 8), "<u2")
    model = _Model(n, slots)
    for row in grid[: min(BLOCK, len(ids))]:
        model.predict()
        start, share = model.interval(row)
        width >>= U(TOTAL_BITS)
        low += start * width
        width *= share
        for at, settled in _settled(low, width):
            out[at, sizes[at]] = settled >> TOP_SHIFT
            sizes[at] += 1
        model.learn(row)
    for _ in range(4):
        out[np.arange(n), sizes] = low >> TOP_SHIFT
        sizes += 1
        low <<= U(16)
    coded = out[np.arange(out.shape[1]) < sizes[:, None]]
    return head + checks.tobytes() + sizes.astype("<u2").tobytes() + coded.tobytes()


def decode_ids(data: bytes) -> np.ndarray:
    """The ids in ``data``. ``ValueError`` names the first block that does not match its checksum."""
    magic, block, total, n_counts, check = HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not coded ids")
    n = -(-total // block)
    if n == 0:
        return np.zeros(0, np.uint32)
    begin = HEAD.size + n_counts
    counts = data[HEAD.size : begin]
    if zlib.crc32(counts) != check:
        raise ValueError("the counts of ids are damaged")
    checks = np.frombuffer(data, "<u4", n, begin)
    sizes = np.frombuffer(data, "<u2", n, begin + 4 * n).astype(np.int64)
    coded = np.append(np.frombuffer(data, "<u2", offset=begin + 6 * n), np.zeros(8, "<u2"))
    at = np.cumsum(sizes) - sizes
    code = np.zeros(n, U)
    for k in range(4):
        code = code << U(16) | coded[at + k].astype(U)
    at += 4
    low, width = np.zeros(n, U), np.full(n, ~U(0))
    steps = min(block, total)
    grid = np.zeros((steps, n), np.uint32)
    model = _Model(n, np.frombuffer(zlib.decompress(counts), "<u4"))
    for k in range(steps):
        model.predict()
        width >>= U(TOTAL_BITS)
        ids = model.find(np.minimum((code - low) // width, U((1 << TOTAL_BITS) - 1)).astype(np.uint32)).astype(np.int64)
        grid[k] = ids
        start, share = model.interval(ids)
        low += start * width
        width *= share
        for moved, _ in _settled(low, width):
            code[moved] = code[moved] << U(16) | coded[np.minimum(at[moved], len(coded) - 1)].astype(U)
            at[moved] += 1
        model.learn(ids)
    ids = np.ascontiguousarray(grid.T).ravel()[:total]
    for k in range(n):
        if zlib.crc32(ids[k * block : (k + 1) * block].astype("<u4").tobytes()) != checks[k]:
            raise ValueError(f"block {k} of {n} is damaged")
    return ids
