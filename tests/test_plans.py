"""Plan shape: scans read only the needed columns, filters reach the scan,
aggregations combine map-side, and the core queries run no Python and no
cartesian product."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from folio.operators import duplicates, quotations
from folio.operators import tfidf as tt
from folio.plans import catalog, influence, lines, tfidf
from table_checks import sf_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.001")


def test_corpus_size_reads_only_names(spark, data):
    plan = plan_text(catalog.corpus_size(spark, data))
    assert "ReadSchema: struct<file_name:string>" in plan


def test_target_filter_reaches_scan(spark, data):
    plan = plan_text(catalog.corpus(spark, data).where(F.col("file_name") == "10.txt"))
    assert "EqualTo(file_name,10.txt)" in plan


@pytest.mark.parametrize(
    "query",
    [tfidf.cosine_to_target, tfidf.tfidf_weights, influence.influence_edges, influence.author_degrees, lines.word_count],
)
def test_no_python_or_cartesian(spark, data, query):
    plan = plan_text(query(spark, data))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_word_count_combines_before_shuffle(spark, data):
    plan = plan_text(lines.word_count(spark, data))
    assert "partial_count" in plan


def test_term_counts_reuse_document_partitioning(spark, data):
    # The corpus is partitioned by file_name once; per-document term counts
    # and totals must not add an exchange on file_name of their own.
    plan = plan_text(tfidf.term_frequency(spark, data))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "hashpartitioning" in line]
    by_name = [line for line in exchanges if "hashpartitioning(file_name" in line]
    assert len(by_name) <= 1


@pytest.mark.parametrize(
    "query",
    [
        tfidf.document_norms,
        tfidf.term_yearly_document_frequency,
        tfidf.language_top_terms,
        tfidf.inverse_document_frequency,
        tfidf.document_frequency,
        tfidf.cosine_to_target,
        tfidf.tfidf_weights,
        tfidf.book_keywords,
    ],
)
def test_terms_are_counted_within_documents(spark, data, query):
    # A table of all terms of all documents of a partition would grow with it.
    plan = plan_text(query(spark, data))
    assert not re.search(r"Keys \[2\]: \[file_name#\d+, term#\d+\]", plan)


def test_index_is_built_within_documents(spark):
    lists = spark.createDataFrame([("a.txt", ["to", "be", "or", "to"]), ("b.txt", [])], "file_name string, tokens array<string>")
    index = tt.inverted_index(lists)
    assert "Aggregate" not in plan_text(index)
    assert sorted(map(tuple, index.collect())) == [("be", "a.txt", [1]), ("or", "a.txt", [2]), ("to", "a.txt", [0, 3])]


def test_passages_are_shuffled_once(spark):
    # There are about as many passages as words, each larger than a word.
    rows = [("a", 1900, "p"), ("b", 1905, "p"), ("b", 1901, "p"), ("a", 1900, "q"), ("a", 1950, "q"), ("a", 1900, "r"), ("b", 1900, "r")]
    held = quotations.repeated_passages(spark.createDataFrame(rows, "author string, release_year int, passage string"))
    assert len(re.findall(r"\) Exchange\n", plan_text(held))) == 1
    assert sorted(map(tuple, held.collect())) == [("p", "a", 1900, 1900), ("p", "b", 1901, 1905)]


def test_term_sets_do_not_travel_with_each_candidate(spark):
    sets = spark.createDataFrame([("a", ["x", "y"]), ("b", ["x", "y", "z"]), ("c", ["q"])], "file_name string, terms array<string>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(duplicates.near_duplicate_pairs(sets))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and not [row for row in shuffled if "class_a" in row and "class_b" in row and re.search(r"\bt[ab]#", row)]
