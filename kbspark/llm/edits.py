"""The cheapest edits that give conversations a usable order of roles.

A conversation is usable if it is empty, or an optional system turn and then user and assistant turns in
turn, the last by the assistant. Each of its rows is one byte here, see :func:`row_codes`. An audit spells the
edits in order: K keeps a row, R gives it another role, D deletes it, I inserts an empty turn.

Costs are found from the end of each conversation. Its nodes are pairs of a row and the role before it; only
edits on a cheapest way count. Nodes are then ranked by their next 1, 2, 4, 8, ... edits, with pointers to the
node behind them. Equal ranks mean equal audits, so each different audit is spelled once, by doubled pointers.
"""

from __future__ import annotations

import numpy as np

ROLES = "sua"  # initials; a row's code has their place from 1, or 0 for any other
NO_FAULT, TRUNCATED, DUPLICATE, BLANK = range(4)
RETELL, INSERT, DELETE, CUT_OFF = 3, 3, 4, 3  # costs; a truncated row that stays costs CUT_OFF more

LETTERS = np.frombuffer(b"\0DIKR", np.uint8)  # in ASCII order; 0 ends an audit
AFTER = np.array([2, 2, 3, 2])  # the user or assistant turn that may follow nothing, system, user, assistant
MAY_KEEP = np.array([[0, 0, 0, 0], [1, 0, 0, 0], [1, 1, 0, 1], [0, 0, 1, 0]], dtype=bool)  # by role, then role before
NEVER = 1 << 60
WINDOW = 1 << 16  # rows ranked together


def row_codes(roles: np.ndarray, faults: np.ndarray) -> np.ndarray:
    return (roles + 4 * faults).astype(np.uint8)


def cheapest_edits(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cost of each conversation, and the least letter that a cheapest way can go on with.

    ``first`` has the first row of each conversation and the end of the last. Letters are places in
    ``LETTERS``, by row and role before it. Each conversation has one row more, for its end.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    lengths, ends = lengths[order], first[1:][order]
    places = ends + order  # of each conversation's end among the letters
    letters = np.zeros((len(codes) + len(lengths), 4), np.uint8)
    costs = np.tile([0, 2 * INSERT, INSERT, 0], (len(lengths), 1))
    letters[places] = [0, 2, 2, 0]
    active = len(lengths)
    for back in range(1, int(lengths.max(initial=0)) + 1):
        active = int(np.searchsorted(-lengths, -back, side="right"))
        code, later = codes[ends[:active] - back], costs[:active]
        role, fault = code & 3, code >> 2
        stays = np.where(fault >= DUPLICATE, NEVER, np.where(fault == TRUNCATED, CUT_OFF, 0))[:, None]
        delete = later + DELETE
        keep = np.where(MAY_KEEP[role], later[np.arange(active), role][:, None] + stays, NEVER)
        retell = later[:, AFTER] + RETELL + stays
        cost = np.minimum(np.minimum(delete, keep), retell)
        for _ in range(2):  # two turns may be inserted in a row
            insert = cost[:, AFTER] + INSERT
            cost = np.minimum(cost, insert)
        letters[places[:active] - back] = np.select([delete == cost, insert == cost, keep == cost], [1, 2, 3], 4)
        costs[:active] = cost
    total = np.zeros(len(lengths), np.int64)
    total[order] = costs[:, 0]
    return total, letters


def _spell(letters: np.ndarray, roles: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The audit from each start node, and the node where it ends. A node is ``4 * row + role before``."""
    node = np.arange(letters.size)
    row, before = node >> 2, node & 3
    letter = letters.ravel()
    ahead = np.select([letter == 1, letter == 2, letter == 3], [node + 4, 4 * row + AFTER[before], 4 * row + 4 + roles[row]], 4 * row + 4 + AFTER[before])
    ahead = np.where(letter == 0, node, ahead)
    ranks, pointers = letter.astype(np.int64), [ahead]
    while letter[ahead].any():  # a rank covers as many edits as the last pointer passes
        _, ranks = np.unique(ranks * (int(ranks.max()) + 1) + ranks[ahead], return_inverse=True)
        ahead = ahead[ahead]
        pointers.append(ahead)
    _, chosen, same = np.unique(ranks[starts], return_index=True, return_inverse=True)
    path, owner = starts[chosen], np.arange(len(chosen))
    going = letter[path] != 0
    path, owner = path[going], owner[going]
    for pointer in reversed(pointers):
        path, owner = np.stack([path, pointer[path]], axis=1).ravel(), np.repeat(owner, 2)
        going = letter[path] != 0
        path, owner = path[going], owner[going]
    spelled, cuts = LETTERS[letter[path]].tobytes(), np.searchsorted(owner, np.arange(len(chosen) + 1))
    audits = [spelled[a:b] for a, b in zip(cuts, cuts[1:])]
    return [audits[k] for k in same], ahead[starts]


def least_audits(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The cost of each conversation and, of all its cheapest audits, the first in ASCII order."""
    costs, letters = cheapest_edits(codes, first)
    n = len(costs)
    roles = np.insert(codes & 3, first[1:], 0).astype(np.int64)  # aligned with the letters
    begins = first + np.arange(n + 1)
    audits: list[str] = []
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(begins, begins[low] + WINDOW, side="right")) - 1)
        a, b = int(begins[low]), int(begins[high])
        if b - a <= WINDOW:
            found, _ = _spell(letters[a:b], roles[a:b], 4 * (begins[low:high] - a))
            audits += [x.decode() for x in found]
        else:  # a long conversation, window by window
            parts, state = [], 0
            while a < b:
                end = min(a + WINDOW, b)
                part = letters[a : end + 1].copy() if end < b else letters[a:end]
                if end < b:
                    part[-1] = 0
                found, last = _spell(part, roles[a : a + len(part)], np.array([state]))
                parts.append(found[0])
                a, state = end, int(last[0]) & 3
            audits.append(b"".join(parts).decode())
        low = high
    return costs, audits
