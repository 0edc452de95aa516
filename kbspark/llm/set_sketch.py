"""SetSketch registers: summaries of sets that merge by maximum and tell how similar two sets are.

Each register has its own hash, which gives every element an exponentially distributed number. The register
keeps the smallest one, cut off at both ends and on a scale of powers of ``SPACING``: a larger register means
a smaller number. Two sets agree in a register about as often as their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from kbspark.llm import words as W

SPACING = 1.1
LARGEST = 255
ZERO = 30  # numbers of SPACING**ZERO and more give 0
SURE = 18.0  # of log-likelihood: six standard deviations
FEWEST = 6.0  # standard deviations below the expected number of equal registers
STEPS = 64  # similarities tried


def set_registers(elements: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """The registers of each set, as bytes. Set ``k`` has the hashed elements from ``first[k]`` to ``first[k + 1]``."""
    out = np.zeros((len(first) - 1, registers), np.uint8)
    some = np.flatnonzero(np.diff(first))
    if not len(some):
        return out
    hashes, starts = (W.mix(elements) >> np.uint64(32)).astype(np.uint32), first[some]
    factors = (W.mix(np.arange(1, registers + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    smallest = np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in factors], axis=1)
    exponential = -np.log1p(-(smallest + 0.5) / 2.0**32)
    out[some] = np.clip(np.floor(ZERO - np.log(exponential) / np.log(SPACING)), 0, LARGEST)
    return out


def _larger(share: np.ndarray) -> np.ndarray:
    """The chance that a register is larger in the set which alone holds this share of both sets' sizes."""
    return -np.log1p(-share * (SPACING - 1) / SPACING) / np.log(SPACING)


def maybe_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of sets may have a Jaccard similarity of ``least`` or more.

    ``a`` and ``b`` hold the registers of each pair, ``n_a`` and ``n_b`` the sizes of its sets. From how many
    registers are larger, smaller and equal, the joint likelihood of each similarity follows. A pair is ruled
    out if ``least`` is far less likely than the best, smaller estimate.
    """
    out = (a == b).sum(axis=1) >= a.shape[1] * least - FEWEST * np.sqrt(a.shape[1] * least * (1 - least))
    larger, smaller = (a[out] > b[out]).sum(axis=1)[:, None], (a[out] < b[out]).sum(axis=1)[:, None]
    n_a, n_b = n_a[out], n_b[out]
    equal = a.shape[1] - larger - smaller
    share_a, share_b = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    most = np.minimum(share_a / share_b, share_b / share_a)

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        only_a, only_b = _larger(np.maximum(share_a - share_b * similarity, 0)), _larger(np.maximum(share_b - share_a * similarity, 0))
        log = lambda x: np.log(np.maximum(x, 1e-12))
        return larger * log(only_a) + smaller * log(only_b) + equal * log(1 - only_a - only_b)

    tried = most * np.linspace(0, 1, STEPS)
    found = likelihood(tried)
    best = np.argmax(found, axis=1)
    rows = np.arange(len(best))
    out[out] = (most[:, 0] >= least) & ((tried[rows, best] >= least) | (found[rows, best] - likelihood(np.minimum(least, most))[:, 0] <= SURE))
    return out
