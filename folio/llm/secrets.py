"""Secrets in texts, including those that only show by their company.

Three strong patterns are always reported.  Weak candidates (opaque values,
account names and service addresses) are common in harmless text.  They are
reported only where the parts of a credential stand together: an identifier
and a secret, or an address with either, within a few lines of each other.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import read_table, text_slices

#: Characters before and after a part in which its counterparts may stand.
SCOPE = 200

#: Kinds in order of report: the strong ones first.
STRONG = ("assign", "access", "hex")
KINDS = (*STRONG, "opaque", "account", "endpoint")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# The lookbehinds skip the inside of a run, from which no longer match starts.
_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"),
    "opaque": re.compile(r"(?<![A-Za-z0-9+/])(?=[a-z/+]*[A-Z0-9])[A-Za-z0-9+/]{32,}={0,2}"),
    "account": re.compile(
        r"""(?:user|login|client_id|account)(?:name)?["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.ASCII | re.IGNORECASE
    ),
    "endpoint": re.compile(r"""(?:https?|postgres|mysql|mongodb|redis|amqp|ftp)://[^\s"'<>]+"""),
}
_SECRET, _IDENTIFIER = ("assign", "hex", "opaque"), ("access", "account")
#: Kinds of which one must stand near a weak candidate.
_COUNTERPARTS = {"opaque": (*_IDENTIFIER, "endpoint"), "account": _SECRET, "endpoint": (*_SECRET, "access")}

Span = tuple[int, int, int]


def _near(span: tuple[int, int], others: list[tuple[int, int]], scope: int) -> bool:
    """Whether one of ``others`` (in order, apart from each other) meets the
    span widened by ``scope`` and isn't part of the span itself."""
    at = bisect_right(others, (span[1] + scope,)) - 1
    while at >= 0 and others[at][1] > span[0] - scope:
        if others[at][1] <= span[0] or others[at][0] >= span[1]:
            return True
        at -= 1
    return False


def secret_spans(text: str, scope: int = SCOPE) -> list[Span]:
    """``(start, index in KINDS, end)`` in order, in code points."""
    found = {kind: [m.span() for m in pattern.finditer(text)] for kind, pattern in _PATTERNS.items()}
    found["assign"] = [m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans = []
    for i, kind in enumerate(KINDS):
        for span in found[kind]:
            if kind in STRONG or any(_near(span, found[other], scope) for other in _COUNTERPARTS[kind]):
                spans.append((span[0], i, span[1]))
    return sorted(spans)


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``kind, start, end`` by start,
    for every row.  Null and empty texts have none; repeated rows are reported
    each; other columns are ignored."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t or "", scope)]
                for t in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "secrets"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: int, end: int>>"
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scanned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest of the strong findings and all findings for every one
    of ``documents``."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    strong = F.filter("secrets", lambda s: s["kind"].isin(*STRONG))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(_listed(strong), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
