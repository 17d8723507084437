"""Column expressions for cleaning and tokenizing text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Java's regex ``\s`` and the word count understand it:
# space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WS = r"[ \t\n\x0B\f\r]"

# A start-of-body marker such as ``*** START OF THIS E-TEXT ... ***``.  The
# ``\G`` anchor chains consecutive matches from the start of the text, so a
# global replace removes everything through the last chained marker in linear
# time (an unanchored lazy prefix re-scans the tail from every offset).
HEADER_PATTERN = r"(?is)\G.*?\*{3}[ \t\n\x0B\f\r]*start of.*?\*{3}"
# The end-of-body marker and everything after it.
FOOTER_PATTERN = r"(?is)\*{3}[ \t\n\x0B\f\r]*end of.*"

# Content tokens: maximal runs of two or more lower-case ASCII letters.
CONTENT_TOKEN_PATTERN = "[a-z]{2,}"

# Line terminators: CRLF, a lone CR or LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"

# English stop words removed before TF-IDF weighting (123 words; no
# contractions, and neither "can" nor "would").
STOP_WORDS = (
    "a about above after again against all am an and any are as at be because been "
    "before being below between both but by could did do does doing down during each few "
    "for from further had has have having he her here hers herself him himself his how i "
    "if in into is it its itself just me more most my myself no nor not of off on once "
    "only or other our ours ourselves out over own same she should so some such than that "
    "the their theirs them themselves then there these they this those through to too under "
    "until up very was we were what when where which while who whom why will with you "
    "your yours yourself yourselves"
).split()


def strip_boilerplate(text: Column) -> Column:
    """Body of a document: header through the last chained start marker and
    footer from the first end marker each replaced by one space."""
    return F.regexp_replace(
        F.regexp_replace(F.coalesce(text, F.lit("")), HEADER_PATTERN, " "),
        FOOTER_PATTERN,
        " ",
    )


def content_tokens(body: Column, pattern: str = CONTENT_TOKEN_PATTERN) -> Column:
    """Array of content tokens of a body: lower-cased, then every match of
    ``pattern`` (runs of two or more ASCII letters by default)."""
    return F.regexp_extract_all(F.lower(body), F.lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Array of the lines of a text split at CRLF, CR or LF.

    An empty text is one empty line and a final line break adds no empty line.
    """
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\r\n|\r|\n)\z", "")
    return F.split(trimmed, LINE_BREAK_PATTERN)


def whitespace_split(line: Column) -> Column:
    """Lower-cased line split on runs of ASCII white space.

    Spark keeps every empty piece, so the caller drops the trailing one and,
    for white-space-only lines, the leading one (see ``keeps_leading_empty``).
    """
    return F.split(F.lower(F.coalesce(line, F.lit(""))), ASCII_WS + "+")


def keeps_leading_empty(line: Column) -> Column:
    """Whether a leading empty token of this line is a real token.

    An empty line is one empty token and an indented line starts with one; a
    line of only white space has no tokens at all.
    """
    line = F.coalesce(line, F.lit(""))
    return (line == "") | line.rlike(r"[^ \t\n\x0B\f\r]")
