"""Repair of conversations whose turns are missing, empty, repeated or cut off.

A repaired conversation may open with the system and then alternates between
user and assistant, who has the last word.  Turns can be kept, given another
role or deleted, and empty turns inserted; of all repairs the cheapest is
taken.  A depth-first branch-and-bound finds it: bounds on what the rest of a
conversation costs at least lead the search and cut off every branch that
cannot beat the best repair so far, and where two branches reach the same turn
in the same state, only the better one goes on.

Turns lie sorted over all partitions, so that a long conversation spreads.
The search sees a role and a fault of each turn, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.workspace import scratch_path

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\f\r"

#: States of a repaired conversation by what it ends with.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (EMPTY, ASSISTANT)
SPEAKS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
EXPECTED = {EMPTY: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

_FAULTS = ("blank", "duplicate", "truncated")
_KEPT = pa.list_(pa.struct([("at", pa.int64()), ("place", pa.int64()), ("new_role", pa.string())]))
_REPORT_SCHEMA = pa.schema(
    [("conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("gaps", *_FAULTS, "illegal", "cost")]
    + [("audit", pa.string()), ("kept", _KEPT)]
)
_REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "kept array<struct<at: long, place: long, new_role: string>>"
)


class Edit(NamedTuple):
    """K(eep), R(elabel), D(elete) or I(nsert); the turn after it, the state it
    leads to and, for R and I, the role that it gives."""

    letter: str
    cost: int
    turn: int
    state: int
    role: str | None = None


def _edits(turns: Sequence[tuple[str, str]], at: int, state: int) -> list[Edit]:
    role = EXPECTED[state]
    said = SPEAKS[state, role[0]]
    found = [Edit("I", INSERT, at, said, role)]
    if at < len(turns):
        initial, fault = turns[at]
        found.append(Edit("D", DELETE, at + 1, state))
        if fault not in ("blank", "duplicate"):
            more = CUT_OFF if fault == "truncated" else 0
            found.append(Edit("R", RELABEL + more, at + 1, said, role))
            if (state, initial) in SPEAKS:
                found.append(Edit("K", more, at + 1, SPEAKS[state, initial]))
    return found


def _bounds(turns: Sequence[tuple[str, str]]) -> list[list[int]]:
    """What the turns from each one on cost at least, by state."""
    endless = (len(turns) + 2) * INSERT
    bounds = [[endless] * 4 for _ in range(len(turns) + 1)]
    for state in COMPLETE:
        bounds[-1][state] = 0
    for at in range(len(turns), -1, -1):
        for _ in range(3):  # an insertion leads to another state of the same turn
            for state in range(4):
                least = min(e.cost + bounds[e.turn][e.state] for e in _edits(turns, at, state))
                bounds[at][state] = min(bounds[at][state], least)
    return bounds


def cheapest_repair(turns: Sequence[tuple[str, str]]) -> tuple[int, list[Edit]]:
    """Cost and edits of the cheapest repair of turns, each given as the first
    letter of its role and its fault.  Of equally cheap ones, the edits whose
    letters come first in ASCII order are taken."""
    bounds = _bounds(turns)
    best: tuple[int, str] | None = None
    edits: list[Edit] = []
    reached: dict[tuple[int, int], int] = {}
    path: list[Edit] = []
    stack = [(0, 0, Edit("", 0, 0, EMPTY))]
    while stack:
        depth, cost, edit = stack.pop()
        at, state = edit.turn, edit.state
        if best and cost + bounds[at][state] > best[0]:
            continue
        # Branches of equal cost come in ASCII order, so the first one wins.
        if reached.get((at, state), cost + 1) <= cost:
            continue
        reached[at, state] = cost
        path[depth:] = [edit]
        if at == len(turns) and state in COMPLETE:
            found = (cost, "".join(e.letter for e in path))
            if best is None or found < best:
                best, edits = found, path[1:]
            continue
        further = _edits(turns, at, state)
        further.sort(key=lambda e: (e.cost + bounds[e.turn][e.state], e.letter), reverse=True)
        stack += [(depth + 1, cost + e.cost, e) for e in further]
    return best[0], edits


def _repaired(conv_id: int | None, rows: list[tuple]) -> dict:
    places, numbers, initials, faults = zip(*rows)
    known = {n for n in numbers if n is not None}
    cost, edits = cheapest_repair(list(zip(initials, faults)))
    kept, turn = [], 0
    for edit in edits:
        if edit.letter != "D":
            kept.append({"at": len(kept), "place": None if edit.letter == "I" else places[turn], "new_role": edit.role})
        turn = edit.turn
    return {
        "conv_id": conv_id,
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{f: faults.count(f) for f in _FAULTS},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        "cost": cost,
        "audit": "".join(e.letter for e in edits),
        "kept": kept,
    }


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation and place."""
    rows: list[tuple] = []
    current: int | None = None
    for batch in batches:
        done = []
        for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and conv_id != current:
                done.append(_repaired(current, rows))
                rows = []
            current = conv_id
            rows.append(tuple(row))
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_REPORT_SCHEMA)
    if rows:
        yield pa.RecordBatch.from_pylist([_repaired(current, rows)], schema=_REPORT_SCHEMA)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of the repaired ones.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are
    ignored.  Turns come in order of ``turn``, those without one first, and then
    of role and text.  A null role or text counts as one space, and rows without
    ``conv_id`` are one conversation.

    A turn is blank, or a duplicate of an earlier turn with the same role and
    text, or truncated if it doesn't end in a full stop, question or
    exclamation mark; the first of these that applies counts.  Blank and
    duplicate turns are always deleted.

    The report has ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate,
    truncated, illegal`` (neighbours whose roles don't follow each other),
    ``cost`` and ``audit``, the edits in order: K(eep), R(elabel), D(elete),
    I(nsert).  The turns are ``conv_id, at`` (from 0), ``role, text``.  An empty
    table gives no rows.
    """
    spark = conversations.sparkSession
    path = scratch_path(spark, "conversations")
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    (
        conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
        .repartitionByRange("conv_id", "turn", "role")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select(
            "*",
            F.monotonically_increasing_id().alias("place"),
            # A digest of who says what in which conversation.
            F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text")).alias("said"),
            (trimmed == "").alias("blank"),
            (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("truncated"),
        )
        .write.parquet(f"{path}/turns")
    )
    turns = spark.read.parquet(f"{path}/turns")
    first = turns.groupBy("said").agg(F.min("place").alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("truncated"), "truncated")
    (
        turns.join(first, "said")
        .select("conv_id", "place", "turn", F.substring("role", 1, 1), F.coalesce(fault, F.lit("")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_search, _REPORT)
        .write.parquet(f"{path}/report")
    )
    report = spark.read.schema(_REPORT).parquet(f"{path}/report")
    repaired = (
        report.select("conv_id", F.inline("kept"))
        .join(spark.read.parquet(f"{path}/turns").select("place", "role", "text"), "place", "left")
        .select("conv_id", "at", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    )
    return report.drop("kept"), repaired


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation; one is held at a time."""
    digest, current = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if digest and conv_id == current:
                digest.update(b"\n")
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                digest, current = hashlib.sha256(), conv_id
            digest.update(f"{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each conversation's turns, written as
    ``role:text`` with line feeds between them; ``turns`` is what
    ``repair_conversations`` returns."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "role", "text")
    return ordered.mapInArrow(_digest, "conv_id long, sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with the digest of each repaired
    conversation in ``repaired_sha256``; that of no turns is the digest of
    nothing."""
    report, turns = repair_conversations(conversations)
    digests = conversation_digests(turns).withColumnRenamed("conv_id", "of")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (
        report.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
        .withColumn("repaired_sha256", F.coalesce("sha256", nothing))
        .drop("of", "sha256")
    )
