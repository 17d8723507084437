"""Hand-worked cases for each operator, built as small in-memory tables.

The texts below are made up for the tests; they mimic e-text headers and
markers but belong to no real book.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio.operators import catalog as cat
from folio.operators import tfidf as tt
from folio.operators import wordcount as wc


def _lines(spark, lines):
    return spark.createDataFrame(
        [("f.txt", i, line) for i, line in enumerate(lines)], "file_name string, byte_offset bigint, line string"
    )


def _books(spark, rows):
    return spark.createDataFrame(rows, "file_name string, text string")


def test_whitespace_tokens_keep_leading_and_empty(spark):
    lines = _lines(spark, ["Snow over snow fields", "", "   ", "  Snow; thaw  ", "a\tB", "\x0bx\x0c", "a b"])
    tokens = wc.whitespace_tokens(lines)
    got = {}
    for r in tokens.collect():
        got.setdefault(r.byte_offset, []).append((r.position, r.word))
    assert [w for _, w in sorted(got[0])] == ["snow", "over", "snow", "fields"]
    assert [w for _, w in sorted(got[1])] == [""]
    assert 2 not in got
    assert sorted(got[3]) == [(0, ""), (1, "snow;"), (2, "thaw")]
    assert [w for _, w in sorted(got[4])] == ["a", "b"]
    assert [w for _, w in sorted(got[5])] == ["", "x"]
    # A no-break space is not white space.
    assert [w for _, w in sorted(got[6])] == ["a b"]


def test_word_count_fixture(spark):
    lines = _lines(spark, ["Snow over snow fields", "", "   ", "  Snow; thaw  ", "a\tB"])
    counts = sorted((r.word, r["count"]) for r in wc.word_count(wc.whitespace_tokens(lines)).collect())
    assert counts == [("", 2), ("a", 1), ("b", 1), ("fields", 1), ("over", 1), ("snow", 2), ("snow;", 1), ("thaw", 1)]


def test_top_words_ties_by_byte_order(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("é", 2), ("z", 1), ("", 3)], "word string, count bigint")
    top = [(r["rank"], r.word) for r in wc.top_words(counts, 4).collect()]
    assert top == [(1, ""), (2, "a"), (3, "b"), (4, "é")]


HEADER_BOOKS = [
    ("1.txt", "Title: Alpha\r\nAuthor: Ann\r\nRelease Date: May 1, 2001 [EBook #1]\r\nLanguage: English\r\nCharacter set encoding: ASCII\r\n"),
    ("2.txt", "TITLE:   Beta  \n  second line\nrelease date: [EBook #12345]\nLanguage: english\n"),
    ("3.txt", "Title:\n\nAuthor: Bob\nRelease Date: unknown\nLanguage: English\n"),
    ("4.txt", " Title: indented\nno header\n"),
    ("5.txt", "Title: One\nTitle: Two\nRelease Date: 2001\n"),
]


def test_header_extraction(spark):
    catalog = cat.extract_metadata(_books(spark, HEADER_BOOKS))
    rows = {r.file_name: tuple(r)[1:] for r in catalog.collect()}
    assert rows["1.txt"] == ("Alpha", "Ann", "May 1, 2001 [EBook #1]", "English", "ASCII", 2001)
    assert rows["2.txt"] == ("Beta", "", "[EBook #12345]", "english", "", 1234)
    assert rows["3.txt"] == ("Author: Bob", "Bob", "unknown", "English", "", None)
    assert rows["4.txt"] == ("", "", "", "", "", None)
    assert rows["5.txt"] == ("One", "", "2001", "", "", 2001)


def test_header_statistics(spark):
    catalog = cat.extract_metadata(_books(spark, HEADER_BOOKS))
    assert sorted(tuple(r) for r in cat.books_per_year(catalog).collect()) == [(1234, 1), (2001, 2)]
    assert [tuple(r) for r in cat.language_counts(catalog).collect()] == [("English", 2), ("english", 1)]
    assert cat.average_title_length(catalog).first()[0] == pytest.approx(5.75)
    missing = dict((r.field, r.missing) for r in cat.missing_metadata(catalog).collect())
    assert missing == {"encoding": 4, "language": 2, "release_date": 1, "title": 1}


def test_header_tab_value_kept_and_bom_blocks_label(spark):
    books = _books(spark, [("t.txt", "Title:\t\nAuthor: X\n"), ("b.txt", "﻿Title: T\nLanguage:  French \n")])
    rows = {r.file_name: r for r in cat.extract_metadata(books).collect()}
    assert rows["t.txt"].title == "Author: X"
    assert rows["b.txt"].title == ""
    assert rows["b.txt"].language == "French"


def test_rollup_levels(spark):
    catalog = cat.extract_metadata(_books(spark, HEADER_BOOKS))
    rows = sorted(tuple(r) for r in cat.books_per_year_language(catalog).collect() if r.level == 2)
    assert rows == [(None, None, 2, 3)]


TFIDF_BOOKS = [
    ("10.txt", "junk *** START OF X *** Apple apple banana the a *** END OF X *** licence"),
    ("11.txt", "apple banana"),
    ("12.txt", "banana cherry"),
    ("13.txt", "Café don't x1y"),
    ("14.txt", "the of a"),
]


def test_tokens_and_idf(spark):
    books = _books(spark, TFIDF_BOOKS)
    terms = tt.content_terms(books)
    got = {}
    for r in terms.collect():
        got.setdefault(r.file_name, []).append((r.position, r.term))
    assert [t for _, t in sorted(got["10.txt"])] == ["apple", "apple", "banana"]
    assert [t for _, t in sorted(got["13.txt"])] == ["caf", "don"]
    assert "14.txt" not in got
    model = tt.tfidf_model(books)
    idf = {r.term: (r.df, round(r.idf, 6)) for r in model["idf"].collect()}
    assert idf == {
        "apple": (2, 0.510826),
        "banana": (3, 0.223144),
        "caf": (1, 0.916291),
        "cherry": (1, 0.916291),
        "don": (1, 0.916291),
    }


def test_strip_is_linear_on_long_text(spark):
    import time

    text = "*** START OF X ***" + ("word " * 400_000) + "*** START OF Y *** tail *** END OF Z *** licence"
    books = _books(spark, [("big.txt", text)])
    start = time.perf_counter()
    body = tt.strip_boilerplate(books).first().body
    assert time.perf_counter() - start < 20
    assert body == "   tail  "


GRAPH_ROWS = [
    ("A", 2000), ("A", 2000), ("A", 2004), ("B", 2003), ("C", 2005), ("D", 2005),
    ("E", 2010), ("F", 2020), ("", 2001), ("G", None),
]


def test_file_name_check_counts_files_and_rejects_clashes(spark):
    from folio.sources.tables import check_unique_file_names, read_corpus

    # Made-up listing: a repeated row, a hidden draft and an empty file.
    rows = [
        ("lib/1/1.txt", "1.txt", "one"),
        ("lib/1/1.txt", "1.txt", "one"),
        ("lib/2/2.txt", "2.txt", ""),
        ("lib/2/_draft.txt", "_draft.txt", "draft"),
    ]
    listing = spark.createDataFrame(rows, "path string, file_name string, text string")
    assert check_unique_file_names(listing) == 2
    assert sorted(tuple(r) for r in read_corpus(listing).collect()) == [("1.txt", "one"), ("2.txt", "")]
    clash = listing.unionByName(spark.createDataFrame([("other/1.txt", "1.txt", "x")], listing.schema))
    with pytest.raises(ValueError):
        check_unique_file_names(clash)
