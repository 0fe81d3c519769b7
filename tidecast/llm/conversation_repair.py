"""Repairs the structure of conversations: turns that are empty, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Each turn is kept, given another role or deleted, and turns can be inserted,
at the least total cost. What a turn costs depends only on its role's initial and its
first fault, so equal neighbours form a run. A run's cheapest moves between the states of a
conversation are a min-plus matrix power, built from the cached binary powers of
one turn's matrix. The choices of single turns are then unrolled from the run's end costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import ship_package

WHITE = " \t\n\x0b\x0c\r"
#: What a conversation ends with so far: nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: States that each added turn may follow, by its role's initial.
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
NEVER = 1 << 40


def choices(initial: str, fault: str) -> list[tuple[str, int, int, int]]:
    """(letter, state before, state after, cost) of everything that can be done with one turn."""
    found = [("D", state, state, DELETE) for state in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        found += [("K", a, b, KEEP + extra) for a, b in FOLLOWS.get(initial, {}).items()]
        found += [("R", a, b, REROLE + extra) for role in "ua" for a, b in FOLLOWS[role].items()]
    return found


#: An inserted turn moves a conversation on without using up a turn.
INSERTS = [("I", a, b, INSERT) for role in "ua" for a, b in FOLLOWS[role].items()]


def _matrix(steps: list[tuple[str, int, int, int]]) -> np.ndarray:
    out = np.full((4, 4), NEVER)
    for _, a, b, cost in steps:
        out[a, b] = min(out[a, b], cost)
    return out


def _then(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Min-plus product: the cheapest way through ``x`` and then ``y``."""
    return np.minimum((x[:, :, None] + y[None]).min(axis=1), NEVER)


# Two inserted turns in a row lead to all states that any number of them does.
_ANY_INSERTS = np.minimum(_matrix(INSERTS), np.where(np.eye(4, dtype=bool), 0, NEVER))
_ANY_INSERTS = _then(_ANY_INSERTS, _ANY_INSERTS)
#: Cost of ending in each state.
_END = _then(_ANY_INSERTS, np.array([[0], [NEVER], [NEVER], [0]]))[:, 0]


@lru_cache(maxsize=4096)
def _power(initial: str, fault: str, k: int) -> np.ndarray:
    """Cheapest moves of 2**k equal turns."""
    if k == 0:
        return _then(_ANY_INSERTS, _matrix(choices(initial, fault)))
    half = _power(initial, fault, k - 1)
    return _then(half, half)


@lru_cache(maxsize=256)
def _steps(initial: str, fault: str) -> list[tuple[str, int, int, int, int]]:
    """Choices in the order of their letters, with the turns they use up; an insertion uses none."""
    return sorted([(*x, 1) for x in choices(initial, fault)] + [(*x, 0) for x in INSERTS])


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, list[tuple[str, int]]]:
    """Least cost for turns of (initial, fault), and its edits as (letter, state after).

    Of equally cheap edits those whose letters are least in order are taken.
    """
    runs = [(*symbol, len(list(same))) for symbol, same in groupby(turns)]
    ends = [_END]
    for initial, fault, n in reversed(runs):
        cost = ends[-1]
        for k in range(n.bit_length()):
            if n >> k & 1:
                cost = np.minimum((_power(initial, fault, k) + cost).min(axis=1), NEVER)
        ends.append(cost)
    total, state, edits = int(ends[-1][NOTHING]), NOTHING, []
    for (initial, fault, n), after in zip(runs, reversed(ends[:-1])):
        # Costs from each turn of the run on, from its last turn back.
        one, left = _power(initial, fault, 0), [after]
        for _ in range(n):
            left.append((one + left[-1]).min(axis=1))
        left = [x.tolist() for x in reversed(left)]
        steps, at = _steps(initial, fault), 0
        while at < n:
            for letter, a, b, cost, used in steps:
                if a == state and cost + left[at + used][b] == left[at][state]:
                    edits.append((letter, b))
                    state, at = b, at + used
                    break
    while state not in (NOTHING, ASSISTANT):
        _, _, state, _ = next(x for x in INSERTS if x[1] == state and INSERT + _END[x[2]] == _END[state])
        edits.append(("I", state))
    return total, edits


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text), or ''."""
    seen, found = set(), []
    for turn in turns:
        last = turn[1].rstrip(WHITE)[-1:]
        found.append("blank" if not last else "duplicate" if turn in seen else "" if last in ".!?" else "truncated")
        seen.add(turn)
    return found


def repair(turns: list[tuple[str, str]]) -> tuple[int, str, str, list[str]]:
    """Cost, letters of the edits, the repaired conversation as ``role:text`` lines, and the faults of all turns."""
    found = faults(turns)
    cost, edits = cheapest_edits([(role[:1], fault) for (role, _), fault in zip(turns, found)])
    lines, at = [], 0
    for letter, state in edits:
        if letter == "I":
            lines.append(f"{ROLES[state]}:")
            continue
        role, text = turns[at]
        at += 1
        if letter != "D":
            lines.append(f"{role if letter == 'K' else ROLES[state]}:{text}")
    return cost, "".join(letter for letter, _ in edits), "\n".join(lines), found


OUT = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                 ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _summary(conv_id: int | None, numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    cost, audit, text, found = repair(turns)
    known = {x for x in numbers if x is not None}
    pairs = zip(turns, turns[1:])
    return {"conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{name: found.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0][:1] + b[0][:1] not in SOUND_PAIRS for a, b in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256(text.encode()).hexdigest()}


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its rows in order; only the conversation at hand is in memory."""
    none = object()
    conv_id, numbers, turns, done = none, [], [], []
    for batch in batches:
        for key, present, turn, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "present", "turn", "role", "text"))):
            if key != conv_id:
                if conv_id is not none:
                    done.append(_summary(conv_id, numbers, turns))
                conv_id, numbers, turns = key, [], []
            if present:
                numbers.append(turn)
                turns.append((role, text))
        if done:
            yield pa.RecordBatch.from_pylist(done, OUT)
            done = []
    if conv_id is not none:
        yield pa.RecordBatch.from_pylist([_summary(conv_id, numbers, turns)], OUT)


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conv_id of ``rows`` (conv_id, turn, role, text) and of ``conversations`` (conv_id).

    Rows count by turn, those without one first, and by role and text among equal turns.
    A null role or text is one space. ``gaps`` counts missing turn numbers; ``blank``,
    ``duplicate`` and ``truncated`` the first faults of the rows; ``illegal`` the neighbours
    whose roles may not follow each other. ``cost`` and ``audit`` (K keep, R give
    another role, D delete, I insert) are those of the cheapest repair, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. A conversation without
    rows is sound as it is. Null ids are one conversation.

    A conversation's digest runs over all its text, so one task reads it, row by row.
    """
    ship_package(rows.sparkSession)
    filled = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    turns = rows.select("conv_id", F.lit(True).alias("present"), F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    if conversations is not None:
        turns = turns.unionByName(conversations.select("conv_id").distinct().withColumn("present", F.lit(False)), allowMissingColumns=True)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    counts = ", ".join(f"{name} long" for name in OUT.names[1:7])
    return ordered.mapInArrow(_conversations, f"conv_id long, {counts}, audit string, repaired_sha256 string")
