"""Repairs the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns can be kept, given another role, deleted
or inserted.  Iterative-deepening A* finds the cheapest edits: a depth-first
search in the order of the edits' initials under a rising bound on the cost.
States that failed are remembered with the cost they need at least, so the
first path found is the first in that order among the cheapest.

Turns stream through the tasks in order; of each conversation only one byte a
turn is held together.  Long conversations are searched in segments, from the
last to the first, each from every state in which it may begin.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns searched together.
SEGMENT = 150
#: Characters that do not count as content.
SPACE = " \t\n\x0b\x0c\r"

# A conversation's state is its last role: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = ["", "system", "user", "assistant"]
#: The state after a turn with the role that is due.
DUE = [USER, USER, ASSISTANT, USER]
#: Neighbouring roles that are in order.
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
#: What is inserted after the last turn in each state, and its cost.
ENDINGS = ["", "II", "I", ""]
ENDING_COSTS = [INSERT * len(edits) for edits in ENDINGS]


def cheapest_edits(codes: bytes, state: int, later: list[int]) -> tuple[int, str, int]:
    """(cost, edits, last state) of the cheapest edits of some turns, ties by the edits' initials.

    A turn's code is four times its fault plus its role.  ``state`` is the one
    before the first turn, and ``later`` the cost of what follows from each state.
    """
    count, edits = len(codes), []
    floor = [min(later)] * (count + 1)
    for i in range(count - 1, -1, -1):
        # A faulty turn costs at least its deletion.
        floor[i] = floor[i + 1] + DELETE * (codes[i] > ASSISTANT)
    needed: dict[int, int] = {4 * count + s: cost for s, cost in enumerate(later)}

    def moves(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        fault, role = divmod(codes[i], 4)
        yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, DUE[state]
        if fault in (SOUND, TRUNCATED):
            extra = CUT_OFF * (fault == TRUNCATED)
            if role == DUE[state] or (role == SYSTEM and state == START):
                yield "K", extra, i + 1, role
            yield "R", extra + REROLE, i + 1, DUE[state]

    def search(i: int, state: int, bound: int) -> int | None:
        """The last state, or None if no path keeps to the bound."""
        if i == count:
            return state
        least = 1 << 60
        for edit, cost, to, role in moves(i, state):
            key = 4 * to + role
            if cost + needed.get(key, floor[to]) <= bound:
                end = search(to, role, bound - cost)
                if end is not None:
                    edits.append(edit)
                    return end
            least = min(least, cost + needed.get(key, floor[to]))
        needed[4 * i + state] = least
        return None

    while True:
        bound = needed.get(state, floor[0])
        end = search(0, state, bound)
        if end is not None:
            return bound, "".join(reversed(edits)), end


def cheapest_repair(codes: bytes, segment: int = SEGMENT) -> tuple[int, str]:
    """(cost, edits) that make a whole conversation sound."""
    later, parts = ENDING_COSTS, []
    for begin in reversed(range(0, len(codes), segment)):
        states = range(4) if begin else [START]
        parts.append([cheapest_edits(codes[begin : begin + segment], state, later) for state in states])
        later = [cost for cost, _, _ in parts[-1]]
    state, edits = START, []
    for part in reversed(parts):
        _, found, state = part[state]
        edits.append(found)
    return later[START], "".join(edits) + ENDINGS[state]


def repaired(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn after the edits."""
    state, turns = START, iter(turns)
    for edit in edits:
        role, text = (NAMES[DUE[state]], "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = INITIALS[role[:1]] if edit == "K" else DUE[state]
        yield (role if edit == "K" else NAMES[state]), text


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns' columns as used here, with ``place``, by which a conversation is ordered."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    keys = {"turn": F.col("turn").cast("long"), "role": role, "opening": F.substring(text, 1, 40), "digest": F.md5(text)}
    place = F.struct(*(key.alias(name) for name, key in keys.items()))
    return turns.select("conv_id", role.alias("role"), text.alias("text"), place.alias("place"))


def _code() -> Column:
    """Four times the fault that the turn has by itself, plus its role."""
    content = F.rtrim("text", F.lit(SPACE))
    complete = F.right(content, F.lit(1)).isin(".", "!", "?")
    fault = F.when(content == "", BLANK).when(complete, SOUND).otherwise(TRUNCATED)
    role = F.lit(START)
    for initial, state in INITIALS.items():
        role = F.when(F.col("role").startswith(initial), state).otherwise(role)
    return 4 * fault + role


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_AUDIT = pa.schema([("conv_id", pa.int64()), ("figures", pa.list_(pa.int64())), ("audit", pa.string())])


def _audit(conversation: Iterable[tuple]) -> tuple[list[int], str]:
    """The figures of a conversation's turns and the edits that repair it."""
    codes, first, last, distinct = bytearray(), None, None, 0
    for _, turn, code in conversation:
        codes.append(code)
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    gaps = last - first + 1 - distinct if distinct else 0
    faults = [sum(codes.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    illegal = sum((a % 4, b % 4) not in LEGAL for a, b in zip(codes, memoryview(codes)[1:]))
    cost, edits = cheapest_repair(bytes(codes))
    return [gaps, *faults, illegal, cost], edits


def audits(turns: DataFrame) -> DataFrame:
    """(conv_id, figures, audit) of each conversation; ``FIGURES`` names the figures."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((key, *_audit(rows)) for key, rows in groupby(_rows(batches), itemgetter(0)))
        return _batches(found, _AUDIT)

    same = Window.partitionBy("conv_id", "place.role", "place.digest").orderBy("place")
    # Only what the search needs moves between tasks, not the texts.
    coded = _in_order(turns).select("conv_id", "place", _code().alias("code"))
    coded = coded.withColumn("copy", F.row_number().over(same))
    repeats = (F.col("copy") > 1) & (F.floor(F.col("code") / 4) != BLANK)
    coded = coded.withColumn("code", F.when(repeats, 4 * DUPLICATE + F.col("code") % 4).otherwise(F.col("code")))
    ordered = coded.repartition("conv_id").sortWithinPartitions("conv_id", "place", "copy")
    return ordered.select("conv_id", "place.turn", "code").mapInArrow(scan, "conv_id long, figures array<long>, audit string")


def _apply(turns: DataFrame, finish: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema, names: str) -> DataFrame:
    """Stream each conversation's audit, then its turns in order, through ``finish``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for _, rows in groupby(_rows(batches), itemgetter(0)) for row in finish(rows))
        return _batches(found, schema)

    ahead = audits(turns).select("conv_id", "figures", F.lit("").alias("role"), F.col("audit").alias("text"))
    both = ahead.unionByName(_in_order(turns), allowMissingColumns=True)
    # The audit has no place, and so comes before all turns.
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("place"))
    return ordered.select("conv_id", "figures", "role", "text").mapInArrow(scan, names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of the repaired conversations, ``place`` from 0.

    ``turns`` has conv_id, turn, role and text.  Turns are taken by number,
    those without one first, ties by role and text.  Null roles and texts count
    as empty.  Blank, repeated and some truncated turns go; inserted ones are empty.
    """

    def finish(rows: Iterator[tuple]) -> Iterator[tuple]:
        key, _, _, edits = next(rows)
        for place, (role, text) in enumerate(repaired(edits, ((r[2], r[3]) for r in rows))):
            yield key, place, role, text

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _apply(turns, finish, schema, "conv_id long, place long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of each of the ``conversations``.

    Conversations without turns have no faults, no edits and an empty text.
    """

    def finish(rows: Iterator[tuple]) -> Iterator[tuple]:
        key, figures, _, edits = next(rows)
        digest, joint = hashlib.sha256(), ""
        for role, text in repaired(edits, ((r[2], r[3]) for r in rows)):
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        for _ in rows:
            pass
        yield key, figures, edits, digest.hexdigest()

    schema = _AUDIT.append(pa.field("repaired_sha256", pa.string()))
    names = "key long, figures array<long>, audit string, repaired_sha256 string"
    found = _apply(turns, finish, schema, names)
    every = conversations.select("conv_id").distinct()
    nothing = hashlib.sha256().hexdigest()
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("key")), "left").select(
        "conv_id",
        *(F.coalesce(F.col("figures")[i], F.lit(0)).alias(name) for i, name in enumerate(FIGURES)),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
    )
