"""Column expressions that read ``Label: value`` header fields of a book."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalog columns and the header labels they are read from, in catalog order.
HEADER_FIELDS = (
    ("title", "Title"),
    ("author", "Author"),
    ("release_date", "Release Date"),
    ("language", "Language"),
    ("encoding", "Character set encoding"),
)


def field_pattern(label: str) -> str:
    """Regex for the first ``label:`` at a line start and its value.

    The label matches in any ASCII case at the start of the text or right
    after CR or LF.  White space after the colon is skipped across line
    breaks, so an empty field takes the next non-blank line, and the value
    runs to the next CR or LF.
    """
    return r"(?i)(?:\A|(?<=[\r\n]))" + re.escape(label) + r":[ \t\n\x0B\f\r]*([^\r\n]+)"


def header_field(text: Column, label: str) -> Column:
    """Value of the first ``label`` line of ``text`` with spaces trimmed; ''
    when the label is absent (tabs are kept, as only U+0020 is trimmed)."""
    return F.trim(F.regexp_extract(F.coalesce(text, F.lit("")), field_pattern(label), 1))


def release_year(release_date: Column) -> Column:
    """First four consecutive ASCII digits of a release date as INT, or NULL.

    There is no range check: ``[E-text #12345]`` alone reads as 1234.
    """
    digits = F.regexp_extract(F.coalesce(release_date, F.lit("")), r"([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def normalize_space(value: Column) -> Column:
    """Trim Unicode white space at both ends, collapse inner runs to one
    space, and turn '' into NULL."""
    collapsed = F.regexp_replace(value, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.when(trimmed != "", trimmed)


def person_name(author: Column) -> Column:
    """An author's name for comparison: white space normalized, 'Last, First'
    turned into 'First Last', lower-cased."""
    name = F.coalesce(normalize_space(author), F.lit(""))
    parts = F.transform(F.split(name, ","), lambda part: F.trim(part))
    last, first = F.get(parts, F.lit(0)), F.get(parts, F.lit(1))
    two_parts = (F.size(parts) == 2) & (last != "") & (first != "")
    return F.lower(F.when(two_parts, F.concat_ws(" ", first, last)).otherwise(name))
