"""Quality of a text by the votes of its nearest labelled neighbours.

Texts become latent-semantic vectors: frequencies of short byte sequences,
weighted by how few documents have them, projected on the main directions of
the labelled texts.  Every document is compared with all labelled vectors in
blocks of matrix products, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import read_table, text_slices
from folio.llm.grams import SLICE_BYTES, counts, unit_rows
from folio.llm.language import held_out, labelled_sample

ORDERS = (2, 3)
BITS = 12
#: Labelled texts of each label that vote at most.
TEXTS_PER_LABEL = 1500
DIMENSIONS = 64
NEIGHBOURS = 25
ROWS = 1024
GOOD = 0.3  # least score of a text that is predicted to be good


@dataclass
class QualityModel:
    projection: np.ndarray  # weighted sequences x dimensions
    voters: np.ndarray  # labelled vectors
    labels: np.ndarray

    def vectors(self, texts: pa.Array) -> np.ndarray:
        return unit_rows(np.log1p(counts(texts, ORDERS, BITS)) @ self.projection)

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        likeness = self.vectors(texts) @ self.voters.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 1e-6)
        return np.clip((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def _document_frequencies(documents: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of those with each hashed sequence."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = 0, np.zeros(1 << BITS, np.int64)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES, max_rows=ROWS):
            rows += batch.num_rows
            found += (counts(batch.column(0), ORDERS, BITS) > 0).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(-1, len(found)), "n": np.append(rows, found)})

    sums = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    by_cell = dict(map(tuple, sums))
    return by_cell.get(-1, 0), np.array([by_cell.get(i, 0) for i in range(1 << BITS)])


def fit_quality(documents: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> QualityModel:
    """Learn from the texts of ``documents`` that ``labels`` (``doc_id`` and
    ``quality``, 0 or 1) covers, at most ``per_label`` of each; rarity counts
    over all ``documents``."""
    total, frequency = _document_frequencies(documents)
    rarity = np.log((1 + total) / (1 + frequency)).astype(np.float32)
    known = documents.where("text is not null")
    keys = known.select("doc_id", F.xxhash64("text").alias("key")).join(labels.where("quality is not null"), "doc_id")
    sample = sorted(map(tuple, labelled_sample(keys, known, "quality", per_label).collect()))
    marks = np.array([label for _, label in sample], np.float64)
    if not sample:
        return QualityModel(np.zeros((1 << BITS, 1)), np.zeros((0, 1)), marks)
    texts = pa.array([text for text, _ in sample], pa.string())
    blocks = [np.log1p(counts(texts.slice(at, ROWS), ORDERS, BITS)) for at in range(0, len(texts), ROWS)]
    rows = unit_rows(np.concatenate(blocks) * rarity)
    # Main directions by a randomised range finder with two power steps.
    basis = np.random.default_rng(0).standard_normal((len(rows), min(DIMENSIONS + 10, len(rows)))).astype(np.float32)
    for _ in range(3):
        basis, _ = np.linalg.qr(rows.T @ basis)
        basis, _ = np.linalg.qr(rows @ basis)
    directions = np.linalg.svd(basis.T @ rows, full_matrices=False)[2][:DIMENSIONS]
    model = QualityModel((rarity[:, None] * directions.T).astype(np.float32), np.zeros((0, 1)), marks)
    model.voters = np.concatenate([model.vectors(texts.slice(at, ROWS)) for at in range(0, len(texts), ROWS)])
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``quality_score``, 0 to 1; higher is better.

    Whole texts count; null counts as empty.  An empty text is equally near to
    all labelled ones.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES, max_rows=ROWS):
            scores = pa.array(model.scores(pc.fill_null(batch.column("text"), "")).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])

    kept = documents.drop("quality_score")
    return kept.mapInArrow(score, kept.withColumn("quality_score", F.lit(0.0)).schema)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").cast("long"), "quality")
    tested = held_out(5, 0)
    model = fit_quality(documents, labels.where(~tested))
    found = score_quality(documents.withColumn("held_out", tested), model)
    return found.select(
        "doc_id",
        "held_out",
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD).cast("int").alias("predicted"),
    )
