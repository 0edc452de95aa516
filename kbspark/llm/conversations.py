"""Repair the structure of conversations: lost, empty, repeated and cut-off turns, and roles out of order.

What a repair costs is decided on one byte for each turn, see :mod:`kbspark.llm.edits`. The texts are then
streamed past the audits in order, so no conversation is ever held whole, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.llm import edits as E

WHITE_SPACE = " \t\n\v\f\r"
NO_TURN = -(1 << 63)  # a null turn comes first
ORDER = ("conv_id", "at", "role", "mark_1", "mark_2")
PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
OUT_ROWS = 1000
HELD_ROWS = 1 << 16
LEGAL = np.zeros((4, 4), dtype=bool)  # the row before, then this one
LEGAL[[1, 2, 3], [2, 3, 2]] = True


def _marked(turns: DataFrame) -> DataFrame:
    """Turns in terms of their order and the hashes of their texts."""
    text, at = F.coalesce("text", F.lit("")), F.coalesce(F.col("turn").cast("bigint"), F.lit(NO_TURN))
    return turns.select("conv_id", at.alias("at"), "role", F.xxhash64(text).alias("mark_1"), F.xxhash64(F.lit(1), text).alias("mark_2"), text.alias("text"))


def turn_codes(turns: DataFrame) -> DataFrame:
    """The different turns of each conversation: ``copies``, ``fault``, ``initial``, and whether they are the ``first`` of their kind.

    Both groupings are combined before they are shuffled, so a turn with very many copies takes no more room.
    """
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(end == "", E.BLANK).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), E.TRUNCATED).otherwise(E.NO_FAULT)
    initial = F.coalesce(F.position(F.left("role", F.lit(1)), F.lit(E.ROLES)), F.lit(0))
    initial = F.when(F.col("role") == "", 0).otherwise(initial)
    rows = _marked(turns).select(*ORDER, F.lit(1).alias("copies"), F.lit(0).alias("first"), fault.alias("fault"), initial.alias("initial"))
    firsts = rows.groupBy("conv_id", "role", "mark_1", "mark_2").agg(F.min("at").alias("at"), F.lit(0).alias("copies"), F.lit(1).alias("first"), F.lit(0).alias("fault"), F.lit(0).alias("initial"))
    return rows.unionByName(firsts).groupBy(*ORDER).agg(F.sum("copies").alias("copies"), *(F.max(name).alias(name) for name in ("first", "fault", "initial")))


class _Held:
    """A conversation that may go on in the next batch: one byte for each turn, and its gaps."""

    def __init__(self, conversation, last_turn: int):
        self.conversation, self.last_turn, self.codes, self.gaps = conversation, last_turn, bytearray(), 0

    def extend(self, turns: np.ndarray, codes: np.ndarray) -> None:
        apart = np.diff(turns, prepend=self.last_turn)[np.append(self.last_turn, turns[:-1]) != NO_TURN]
        self.gaps += int((apart[apart > 0] - 1).sum())
        self.last_turn = int(turns[-1])
        self.codes += codes.tobytes()


def _plan(held: list[_Held], kind: pa.DataType) -> pa.RecordBatch:
    codes = np.frombuffer(b"".join(x.codes for x in held), np.uint8)
    first = np.cumsum([0, *(len(x.codes) for x in held)])
    costs, audits = E.least_audits(codes, first)
    roles, faults = codes & 3, codes >> 2
    illegal = np.append(False, ~LEGAL[roles[:-1], roles[1:]])
    illegal[first[:-1]] = False
    count = lambda which: pa.array(np.add.reduceat(which.astype(np.int64), first[:-1]))
    columns = [
        pa.array([x.conversation for x in held], kind), pa.array([x.gaps for x in held], pa.int64()), count(faults == E.BLANK),
        count(faults == E.DUPLICATE), count(faults == E.TRUNCATED), count(illegal), pa.array(costs), pa.array(audits),
    ]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def repair_plans(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id, turn, role, text``), and its cheapest repair.

    Turns are ordered by ``turn``, nulls first; those that share one, by role, then a hash of their texts.
    Each row counts for its first fault: ``blank`` (null, empty or white space), ``duplicate`` (role and text
    stood earlier), ``truncated`` (the last character is not one of ``.!?``). ``gaps`` are turns missing between
    the first and the last, ``illegal`` neighbours whose roles do not follow each other. ``audit`` spells
    the edits as :mod:`kbspark.llm.edits` states. Roles count by their initial; a null role fits nowhere.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, kind = [], 0, None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            at, copies, first, fault, initial = (batch.column(name).to_numpy() for name in ("at", "copies", "first", "fault", "initial"))
            starts = np.cumsum(copies) - copies
            fault = np.repeat(fault, copies)
            again = np.ones(len(fault), dtype=bool)
            again[starts[first == 1]] = False
            codes = E.row_codes(np.repeat(initial, copies), np.where(again & (fault != E.BLANK), E.DUPLICATE, fault))
            turn, starts = np.repeat(at, copies), np.append(starts, len(fault))
            runs = pc.run_end_encode(batch.column("conv_id"))
            begin = 0
            for conversation, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                a, b = starts[begin], starts[end]
                if not held or held[-1].conversation != conversation:
                    if rows >= HELD_ROWS:
                        yield _plan(held, kind)
                        held, rows = [], 0
                    held.append(_Held(conversation, int(turn[a])))
                held[-1].extend(turn[a:b], codes[a:b])
                rows, begin = rows + int(b - a), end
        if held:
            yield _plan(held, kind)

    return turn_codes(turns).repartition("conv_id").sortWithinPartitions(*ORDER).mapInArrow(plans, f"conv_id {kind}, {PLAN}")


def _edited(rows: Iterator[dict]) -> Iterator[tuple]:
    """The turns that stay, in order, with their place. An audit comes before the turns of its conversation."""
    conversation, audit, at, place, last = None, "", 0, 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, last
        while audit[at : at + 1] == "I":
            last = "assistant" if last == "u" else "user"
            yield conversation, place, last, ""
            at, place, last = at + 1, place + 1, last[0]

    for row in rows:
        if row["audit"] is not None:
            yield from inserted()
            conversation, audit, at, place, last = row["conv_id"], row["audit"], 0, 0, ""
            continue
        yield from inserted()
        edit, at = audit[at], at + 1
        if edit != "D":
            role = row["role"] if edit == "K" else "assistant" if last == "u" else "user"
            yield conversation, place, role, row["text"]
            place, last = place + 1, role[0]
    yield from inserted()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of each conversation after the edits that :func:`repair_plans` chose.

    Each conversation's rows lie together and in order in one partition.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    first = plans.select("conv_id", F.lit(NO_TURN).alias("at"), F.lit(None).cast("string").alias("role"), F.lit(0).alias("mark_1"), F.lit(0).alias("mark_2"), F.lit("").alias("text"), "audit")
    both = _marked(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(first)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:]).select("conv_id", "role", "text", "audit")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = []

        def rows() -> Iterator[dict]:
            for batch in batches:
                types[:] = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
                yield from batch.to_pylist()

        out: list[tuple] = []
        to_batch = lambda: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], ["conv_id", "place", "role", "text"])
        for row in _edited(rows()):
            out.append(row)
            if len(out) == OUT_ROWS:
                yield to_batch()
                out = []
        if out:
            yield to_batch()

    return ordered.mapInArrow(edit, f"conv_id {kind}, place bigint, role string, text string")


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each conversation as lines ``role:text``."""
    conversation, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["place"] == 0:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = row["conv_id"], hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{row['role']}:{row['text']}".encode())
        kind = batch.schema.field("conv_id").type
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], kind), pa.array([x for _, x in done])], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conversation], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`repair_plans` with ``repaired_sha256``, a hash of each repaired conversation, for every ``conv_id`` in ``conversations``.

    One without turns has nothing wrong, an empty audit and the hash of an empty text.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    plans = repair_plans(turns)
    hashes = repaired_turns(turns, plans).mapInArrow(_hashes, f"conv_id {kind}, repaired_sha256 string")
    found = conversations.select(F.col("conv_id").alias("of")).distinct()
    found = found.join(plans, F.col("of").eqNullSafe(plans["conv_id"]), "left").drop("conv_id")
    found = found.join(hashes, F.col("of").eqNullSafe(hashes["conv_id"]), "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.select(F.col("of").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
