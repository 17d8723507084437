"""The influence graph, checked against every pair of authors in Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from folio.operators import quotations

WINDOW = 3


@pytest.fixture(scope="module", params=["sparse", "dense"])
def shelf(request, spark):
    """Made-up authors and release years.  Many authors share their years, and
    some years lie within the window of others of the same author."""
    rng = random.Random(5)
    last = {"sparse": 1990, "dense": 1912}[request.param]
    active = {f"Author {i:02}": {rng.randrange(1900, last) for _ in range(rng.choice([1, 1, 2, 4]))} for i in range(60)}
    active |= {f"Twin {i}": {1901, 1903} for i in range(4)} | {f"Late {i}": {2100, 2102} for i in range(3)}
    active["Alone"] = {2500, 2501}
    edges = {
        (a, b)
        for a, b in product(active, active)
        if a != b and any(y < z <= y + WINDOW for y in active[a] for z in active[b])
    }
    years = spark.createDataFrame([(a, y) for a, ys in active.items() for y in ys], "author string, release_year int")
    return years, edges


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_quotations_in_small_blocks(spark, monkeypatch):
    """Made-up books in which some authors repeat runs of letters."""
    monkeypatch.setattr(quotations, "AUTHORS_PER_BLOCK", 2)
    rng = random.Random(9)
    books = [(f"A{i % 7}", rng.choice([1900, 1901, 1950]), [rng.choice("ab") for _ in range(rng.randrange(12))]) for i in range(20)]
    held = {(a, y, tuple(t[i : i + 4])) for a, y, t in books for i in range(len(t) - 3)}
    shared = {(a, b, p) for (a, y, p), (b, z, q) in product(held, held) if p == q and a != b and y < z}
    table = spark.createDataFrame(books, "author string, release_year int, tokens array<string>")
    got = quotations.quotation_counts(quotations.passages(table, length=4))
    assert _rows(got) == {(a, b, n) for (a, b), n in Counter((a, b) for a, b, _ in shared).items()}
