"""Repair the structure of chat conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn.  Every turn of a broken one is kept, given another role or deleted, and empty turns may be
inserted; each edit has a cost.  The cheapest edits come from an iterative-deepening A* search: a
depth-first search in the alphabetical order of the edits (D, I, K, R) under a bound on the whole cost,
which rises until a path is accepted.  A table of failed states says with how much cost left a state has
been tried in vain.  The first accepted path is the answer, so of equally cheap ones the alphabetically
first is taken.

Long conversations are searched in blocks of ``BLOCK_TURNS``: each block for every state it may start and
end in, and the blocks' answers are then put together from the end.  So the time grows with the turns.

Two passes read the turns in order, as a stream.  The first keeps a few bytes of each turn of the current
conversation, never the texts.  The second gets each conversation's edits before its turns.

* Turns are taken in the order of their number, null first; equal numbers by role, then text.
* A null role or text counts as one space.
* A blank turn, and one with the role and text of an earlier one, must go.  A turn without end punctuation costs more to keep.
* All turns with a null id are one conversation.  No rows: no conversations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.session import ship_package

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
BLOCK_TURNS = 32
SOUND_PAIRS = frozenset({"su", "ua", "au"})
#: Faults of a turn, besides none: it must go, or it is cut off.
GONE, CUT = "gone", "cut"
#: States are the last role's initial.  The start and the end of a pair are sound ends.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def _least_costs(turns: list[tuple[str, str]]) -> list[int]:
    """What all turns from each one on cost at least: faulty ones must go or cost more, and sound turns that cannot be
    neighbours need an edit."""
    found = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        role, fault = turns[i]
        found[i] = found[i + 1] + (DELETE if fault else 0)
        if not fault and i + 1 < len(turns) and not turns[i + 1][1] and role + turns[i + 1][0] not in SOUND_PAIRS:
            found[i] = max(found[i], REROLE + found[i + 2])
    return found


def _edits(turn: tuple[str, str] | None, state: str) -> Iterator[tuple[str, int, int, str]]:
    """Each possible edit in alphabetical order: its letter, cost, the turns it takes, and the state after it."""
    due = FOLLOWS[state][-1]
    if turn:
        yield "D", DELETE, 1, state
    yield "I", INSERT, 0, due
    if turn and turn[1] != GONE:
        more = CUT_OFF if turn[1] == CUT else 0
        if turn[0] and turn[0] in FOLLOWS[state]:
            yield "K", KEEP + more, 1, turn[0]
        yield "R", REROLE + more, 1, due


def search(turns: list[tuple[str, str]], start: str, ends: str | tuple[str, ...]) -> tuple[int, str] | None:
    """The cost and letters of the cheapest edits that lead from one state to one of others; None if there are none.

    A turn is its role's initial and its fault."""
    least, failed = _least_costs(turns), {}

    def visit(at: int, state: str, left: int) -> str | None:
        if at == len(turns) and state in ends:
            return ""
        if failed.get((at, state), -1) >= left:
            return None
        for letter, cost, taken, after in _edits(turns[at] if at < len(turns) else None, state):
            if cost + least[at + taken] <= left:
                rest = visit(at + taken, after, left - cost)
                if rest is not None:
                    return letter + rest
        failed[at, state] = left
        return None

    for bound in range(least[0], DELETE * len(turns) + 2 * INSERT + 1):  # at worst all turns go and a pair comes in
        found = visit(0, start, bound)
        if found is not None:
            return bound, found
    return None


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cost and letters of the cheapest edits that make a conversation sound."""
    if len(turns) <= BLOCK_TURNS:
        return search(turns, "", ("", "a"))
    best = {"": (0, ""), "a": (0, "")}  # the answer for all later blocks, by the state before them
    for low in range((len(turns) - 1) // BLOCK_TURNS * BLOCK_TURNS, -1, -BLOCK_TURNS):
        block, now = turns[low:low + BLOCK_TURNS], {}
        for start in FOLLOWS if low else [""]:
            parts = [(search(block, start, (end,)), later) for end, later in best.items() if _leads(block, start, end)]
            options = [(part[0] + later[0], part[1] + later[1]) for part, later in parts if part]
            if options:
                now[start] = min(options)
        best = now
    return best[""]


def _leads(turns: list[tuple[str, str]], start: str, end: str) -> bool:
    """Whether any edits lead from one state to the other."""
    return end in ("u", "a") or start == end or start == "" and any(t == ("s", f) for t in turns for f in ("", CUT))


def _stream(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for low in range(0, len(batch), 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(low, 256).columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _fault(text: str, known: bool) -> str:
    last = text.rstrip(" \t\n\v\f\r")[-1:]
    return "blank" if not last else "duplicate" if known else "truncated" if last not in ".!?" else ""


def _in_order(turns: DataFrame, *columns: str) -> DataFrame:
    """The turns of each conversation together and in order; one conversation is read by one task, as a stream."""
    return turns.repartition("id").sortWithinPartitions("id", *columns)


def _named(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    known = lambda c: F.coalesce(F.col(c), F.lit(" "))
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), known(role_col).alias("role"), known(text_col).alias("text"))


def find_repairs(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: id, gaps (numbers missing between its turns), how many turns are blank, duplicate or
    truncated, illegal (neighbours whose roles cannot follow each other), and cost and letters (audit) of the cheapest edits."""
    turns = _named(turns, id_col, turn_col, role_col, text_col)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def judge(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda r: r[0]):
            seen, states, counts = set(), [], dict.fromkeys(names, 0)
            first = last = None
            for _, turn, role, text in own:
                if turn is not None:
                    counts["gaps"] += turn - last - 1 if last is not None and turn > last else 0
                    last = turn
                code = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
                fault = _fault(text, code in seen)
                seen.add(code)
                counts["illegal"] += first is not None and first + role[:1] not in SOUND_PAIRS
                first = role[:1]
                if fault:
                    counts[fault] += 1
                states.append((first, {"": "", "truncated": CUT}.get(fault, GONE)))
            counts["cost"], audit = cheapest_edits(states)
            yield conversation, *counts.values(), audit

    schema = T.StructType([turns.schema["id"], *(T.StructField(n, T.LongType()) for n in names), T.StructField("audit", T.StringType())])
    return _map_rows(_in_order(turns, "turn", "role", "text"), judge, schema)


def _map_rows(df: DataFrame, make, schema: T.StructType) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: _batches(make(_stream(batches)), arrow), schema)


def apply_repairs(turns: DataFrame, repairs: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """The turns of the repaired conversations: id, position (from 0), role and text, each conversation's in order."""
    turns = _named(turns, id_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    edits = repairs.select("id", *(F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "text")), "audit")

    def edit(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda r: r[0]):
            state, position = "", 0
            for letter in next(own)[4]:
                role, text = next(own)[2:4] if letter != "I" else ("", "")
                if letter == "D":
                    continue
                state = role[0] if letter == "K" else FOLLOWS[state][-1]
                yield conversation, position, role if letter == "K" else ROLES[state], text
                position += 1

    schema = T.StructType([turns.schema["id"], T.StructField("position", T.LongType()), turns.schema["role"], turns.schema["text"]])
    ordered = _in_order(edits.unionByName(turns), F.desc_nulls_last("audit"), "turn", "role", "text")
    return _map_rows(ordered, edit, schema)


def fingerprints(repaired: DataFrame) -> DataFrame:
    """id and sha256 of each conversation of ``apply_repairs``: its turns as ``role:text``, with line feeds between them."""
    def digest(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda r: r[0]):
            found = sha256()
            for _, position, role, text in own:
                found.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield conversation, found.hexdigest()

    return _map_rows(repaired, digest, T.StructType([repaired.schema["id"], T.StructField("sha256", T.StringType())]))
