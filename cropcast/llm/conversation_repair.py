"""Repair of conversations whose turns are missing, repeated, broken off or out of order.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Each turn can be kept, given another role or deleted, and empty
turns can be inserted; the cheapest edits follow from a shortest path through
the few states that a conversation can be in.

The costs from every state to the end, less the smallest of them, take only a
few different values. So the changes that any block of four turns makes to them
are worked out once, and a conversation is read block by block, from its end, by
looking these up (the method of the Four Russians). Then each block is expanded
backward from the costs after it, which tells the edits of its turns and settles
ties.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn that is put in where it fits.
FOLLOWS = (USER, USER, ASSISTANT, USER)
#: For each first letter of a role, the state that a turn leads to from every state; None where it doesn't fit.
FITS = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "": (None,) * 4}
#: What the costs depend on: the first letter of the role and whether the text is broken off, or that the turn must go.
KINDS = [*product(FITS, (False, True)), None]
MUST_GO = KINDS.index(None)
BLOCK = 4
#: Rows that a task hands over together.
ROWS = 1000
FAULTS = ("blank", "duplicate", "truncated")


class BlockTables(NamedTuple):
    """Vectors of normalised costs, and what turns before them change.

    ``vector[v, block]`` is the number of the vector before a block of turns
    when ``v`` comes after it, and ``added[v, block]`` what all costs grow by.
    ``turn_vector`` is the same for one turn, and ``edits[v][kind][state]`` the edits up to and with that turn,
    with the state after them.
    """

    costs: list[tuple[int, ...]]
    turn_vector: np.ndarray
    turn_added: np.ndarray
    vector: np.ndarray
    added: np.ndarray
    edits: list[list[list[tuple[str, int]]]]


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in costs:
        costs = [min(cost, INSERT_COST + costs[FOLLOWS[state]]) for state, cost in enumerate(costs)]
    return costs


def _options(after: tuple[int, ...], kind: tuple[str, bool] | None, state: int) -> Iterator[tuple[float, str, int]]:
    """Cost to the end, edit and next state of each way to treat one turn."""
    yield DELETE_COST + after[state], DELETE, state
    if kind:
        broken = TRUNCATED_COST * kind[1]
        if (kept := FITS[kind[0]][state]) is not None:
            yield broken + after[kept], KEEP, kept
        yield REROLE_COST + broken + after[FOLLOWS[state]], REROLE, FOLLOWS[state]


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    infinite = float("inf")
    numbers = {tuple(int(x) for x in _with_inserts([0, infinite, infinite, 0])): 0}
    costs, vector, added, edits = list(numbers), [], [], []
    for after in costs:  # grows until no new vector comes up
        vector.append([])
        added.append([])
        edits.append([])
        for kind in KINDS:
            before = _with_inserts([min(_options(after, kind, state))[0] for state in range(4)])

            def first_edits(state: int) -> tuple[str, int]:
                # of equally cheap edits the first in the alphabet
                found = [(edit, to) for cost, edit, to in _options(after, kind, state) if cost == before[state]]
                if before[state] == INSERT_COST + before[FOLLOWS[state]]:
                    found.append((INSERT, FOLLOWS[state]))
                edit, to = min(found)
                if edit != INSERT:
                    return edit, to
                rest, to = first_edits(to)
                return INSERT + rest, to

            edits[-1].append([first_edits(state) for state in range(4)])
            key = tuple(int(cost - min(before)) for cost in before)
            if key not in numbers:
                numbers[key] = len(costs)
                costs.append(key)
            vector[-1].append(numbers[key])
            added[-1].append(int(min(before)))
    turn_vector, turn_added = np.array(vector), np.array(added)
    block_vector, block_added = turn_vector, turn_added
    for _ in range(BLOCK - 1):  # one more turn before the block; its kind is the highest digit
        grown = turn_added[block_vector] + block_added[:, :, None]
        block_vector = turn_vector[block_vector].transpose(0, 2, 1).reshape(len(costs), -1)
        block_added = grown.transpose(0, 2, 1).reshape(len(costs), -1)
    return BlockTables(costs, turn_vector, turn_added, block_vector, block_added, edits)


def cheapest_edits(kinds: bytes) -> tuple[int, list[str]]:
    """The cost and the edits of a conversation, given the kinds of its turns.

    There is an entry for each turn, with insertions before its own edit, and
    one for insertions at the end. Of equally cheap edits those first in the
    alphabet are taken.
    """
    tables = block_tables()
    first = len(kinds) % BLOCK  # turns before the first whole block
    digits = np.frombuffer(kinds, np.uint8)[first:].reshape(-1, BLOCK).astype(np.int64)
    blocks = digits @ len(KINDS) ** np.arange(BLOCK - 1, -1, -1)
    cost, vector = 0, 0
    borders = [vector]
    for block in reversed(blocks.tolist()):
        cost += int(tables.added[vector, block])
        vector = int(tables.vector[vector, block])
        borders.append(vector)
    state, edits = START, []
    for begin in range(first - BLOCK, len(kinds), BLOCK):
        part, after = kinds[max(begin, 0) : begin + BLOCK], [borders.pop()]
        for kind in reversed(part):
            if begin < 0:
                cost += int(tables.turn_added[after[-1], kind])
            after.append(int(tables.turn_vector[after[-1], kind]))
        if begin < 0:
            cost += tables.costs[after[-1]][START]
        for kind, vector in zip(part, after[-2::-1]):
            edit, state = tables.edits[vector][kind][state]
            edits.append(edit)
    edits.append({SYSTEM: INSERT * 2, USER: INSERT}.get(state, ""))
    return cost, edits


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together and in order, in two rounds: first what the edits depend on, then the texts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    named = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        text.alias("text"),
        F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")).alias("_trimmed"),
    )
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(F.col("_trimmed") == "", FAULTS[0])
        .when(earlier, FAULTS[1])
        .when(~F.right("_trimmed", F.lit(1)).isin(".", "!", "?"), FAULTS[2])
    )
    # every window and sort below goes by the conversation first, so texts are shuffled once
    placed = named.repartition("conv_id").select("conv_id", "turn", "role", "text", fault.alias("fault"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rounds = placed.withColumn("place", place).withColumn("round", F.explode(F.array(F.lit(0), F.lit(1))))
    return rounds.select(
        "conv_id", "round", "place", "turn", "role", "fault", F.when(F.col("round") == 1, F.col("text")).alias("text")
    ).sortWithinPartitions("conv_id", "round", "place")


class Repair(NamedTuple):
    """A conversation's faults and cheapest edits, and its turns after them as ``(role, text)``."""

    conv_id: int | None
    gaps: int
    faults: dict[str, int]
    illegal: int
    cost: int
    edits: list[str]
    turns: Iterator[tuple[str, str]]


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Repair]:
    """Reads ordered turns one by one; of a conversation only a few bytes a turn are held, never its texts."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, own in groupby(rows, itemgetter(0)):
        rounds = groupby(own, itemgetter(1))
        kinds, faults, illegal, before = bytearray(), dict.fromkeys(FAULTS, 0), 0, None
        first = last = None
        distinct = 0
        for _, _, _, turn, role, fault, _ in next(rounds)[1]:
            letter = role[:1]
            illegal += before is not None and before + letter not in ("su", "ua", "au")
            before = letter
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if fault:
                faults[fault] += 1
            must_go = fault in FAULTS[:2]
            kinds.append(MUST_GO if must_go else KINDS.index((letter if letter in FITS else "", fault is not None)))
        cost, edits = cheapest_edits(bytes(kinds))
        gaps = last - first + 1 - distinct if distinct else 0
        yield Repair(conv_id, gaps, faults, illegal, cost, edits, _edited(next(rounds)[1], edits))


def _edited(rows: Iterator[tuple], edits: list[str]) -> Iterator[tuple[str, str]]:
    state = START
    for steps, row in zip(edits, chain(rows, [None])):
        for step in steps:
            if step == KEEP:
                state = FITS[row[4][:1]][state]
                yield row[4], row[6]
            elif step != DELETE:
                state = FOLLOWS[state]
                yield ("user" if state == USER else "assistant"), (row[6] if step == REROLE else "")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) after its repair.

    Returns ``conv_id``, ``place`` (from 0), ``role`` and ``text``. Turns are
    taken by ``turn``, nulls first, and those with the same number by role and
    text. A null role or text reads as one space. Blank turns, and those whose
    role and text came earlier in the conversation, are always deleted. A
    conversation of which nothing is left has no rows.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((found.conv_id, place, *turn) for found in _repairs(batches) for place, turn in enumerate(found.turns))
        while some := list(islice(rows, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*some), kinds)], names)

    names, kinds = ["conv_id", "place", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
    return _ordered_turns(turns).mapInArrow(repair, "conv_id long, place long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with every conversation of ``turns``, and what its repair costs; see ``repaired_turns``.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` the turns with that first fault,
    and ``illegal`` the neighbours whose roles can't follow each other.
    ``audit`` holds the first letters of the edits in order, and
    ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    ``conversations`` (``conv_id``) names those to report on even if they have
    no turns left. A null ``conv_id`` is one conversation.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((*found[:2], *found.faults.values(), found.illegal, found.cost, "".join(found.edits), _digest(found.turns)) for found in _repairs(batches))
        while some := list(islice(rows, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*some), kinds)], names)

    counts = ["gaps", *FAULTS, "illegal", "cost"]
    names = ["conv_id", *counts, "audit", "repaired_sha256"]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    schema = ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in zip(names, kinds))
    found = _ordered_turns(turns).mapInArrow(report, schema)
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    empty = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": _digest(iter(()))}
    return every.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(name, F.lit(value)).alias(name) for name, value in empty.items()]
    )


def _digest(turns: Iterator[tuple[str, str]]) -> str:
    digest = hashlib.sha256()
    for k, (role, text) in enumerate(turns):
        digest.update(f"{chr(10) * (k > 0)}{role}:{text}".encode())
    return digest.hexdigest()
