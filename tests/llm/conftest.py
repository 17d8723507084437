"""Small documents with the odd cases that real tables hold."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, piece string, row int, start string"


@pytest.fixture(scope="session")
def make_documents(spark):
    """A table of ``(doc_id, text)`` rows; the further columns have names that
    the operators use themselves."""

    def make(rows, langs=None):
        langs = langs or [None] * len(rows)
        full = [(i, t, lang, None, "x", None, "y") for (i, t), lang in zip(rows, langs)]
        return spark.createDataFrame(full, SCHEMA).repartition(3, "doc_id")

    return make


# Made up for the tests: nulls, empty and blank texts, repeated rows, a
# repeated id, other scripts and one very long text.
ODD = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank."),
    (2, None),
    (3, ""),
    (4, "  \n\t "),
    (5, "the QUICK brown fox jumps over the lazy dog near the old river bank."),
    (5, "the QUICK brown fox jumps over the lazy dog near the old river bank."),
    (6, "Ένα δύο τρία. Слово, слово!\n日本語 x\x1cy it's We'LL 42%"),
    (7, "long words " * 30000),
    (None, "no id at all"),
    (6, "another text under a used id"),
]


@pytest.fixture(scope="session")
def odd(make_documents):
    return make_documents(ODD)


@pytest.fixture(scope="session")
def odd_rows():
    return ODD
