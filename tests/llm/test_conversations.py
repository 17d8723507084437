"""Repair of conversations against a search of all edits.

All turns are made up for the tests.
"""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from folio.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, place long, said string"


def every_repair(turns):
    """Cost and letters of all repairs with up to one insertion at each place."""
    inserts = ["", "u", "a"]
    choices = []
    for initial, fault in turns:
        more = 5 * (fault == "truncated")
        own = [("D", 2, "")]
        if fault not in ("blank", "duplicate"):
            own += [("K", more, initial), ("R", 1 + more, "u"), ("R", 1 + more, "a")]
        choices += [inserts, own]
    for pick in product(*choices, inserts):
        edits = [("I", 5, x) if x else ("", 0, "") for x in pick[::2]]
        steps = [e for pair in zip(edits, [*pick[1::2], ("", 0, "")]) for e in pair]
        if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in steps)):
            yield sum(c for _, c, _ in steps), "".join(x for x, _, _ in steps)


def test_search_finds_the_cheapest_repair():
    rng = random.Random(7)
    for _ in range(400):
        turns = [(rng.choice("suuaax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 4))]
        cost, edits = cv.cheapest_repair(turns)
        assert (cost, "".join(e.letter for e in edits)) == min(every_repair(turns))


def test_insertions_are_used_where_they_pay(monkeypatch):
    monkeypatch.setattr(cv, "DELETE", 50)
    monkeypatch.setattr(cv, "RELABEL", 50)
    cost, edits = cv.cheapest_repair([("u", ""), ("u", ""), ("a", "")])
    assert (cost, "".join(e.letter for e in edits)) == (5, "KIKK")


def test_long_conversation():
    turns = [("ua"[i % 2], "truncated" if i % 7 == 3 else "") for i in range(20001)]
    cost, edits = cv.cheapest_repair(turns)
    assert len([e for e in edits if e.letter != "I"]) == len(turns) and cost > 0


def plain_report(rows):
    """Faults, repair and digest of one conversation, turn by turn."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(cv.WHITE_SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [r[1][:1] for r in rows]
    cost, edits = cv.cheapest_repair(list(zip(initials, faults)))
    lines, left = [], list(rows)
    for e in edits:
        _, role, text = (None, None, "") if e.letter == "I" else left.pop(0)
        if e.letter != "D":
            lines.append(f"{e.role or role}:{text}")
    turns = {t for t, _, _ in rows if t is not None}
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        "".join(e.letter for e in edits),
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = ["Yes.", "No!\n", "Why? \t", "cut off", "", " \n", None, "Ünï.", "\xa0", "a:b."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    found = []
    for conv_id in [None, *range(60)]:
        for turn in range(rng.randint(1, 12)):
            found.append((conv_id, rng.choice([turn, turn, turn, turn + 1, None]), rng.choice(roles), rng.choice(texts)))
    return found + found[::9]  # some rows are repeated


def test_report_equals_a_plain_one(spark, rows):
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(5)
    by_conversation = defaultdict(list)
    for conv_id, *row in rows:
        by_conversation[conv_id].append(tuple(row))
    got = {r.conv_id: tuple(r)[1:] for r in cv.repair_report(table).collect()}
    assert got == {c: plain_report(r) for c, r in by_conversation.items()}


def test_repaired_conversations_need_no_repair(spark, rows):
    # Texts differ, so that another role makes no duplicates.
    table = spark.createDataFrame([(*r[:3], f"{i}.", 7, "x") for i, r in enumerate(rows)], SCHEMA)
    report, turns = cv.repair_conversations(table)
    assert report.where("cost > 0").count() > 0
    again = cv.repair_conversations(turns.withColumnRenamed("at", "turn"))[0]
    assert again.where("cost > 0 or illegal > 0 or gaps > 0").count() == 0


def test_no_conversations(spark):
    assert cv.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
