"""Language of a text by a string kernel.

Two texts are alike as far as they share short byte sequences of several
lengths (presence, not frequency).  A few labelled texts serve as landmarks:
Nyström's method turns similarity to them into features, and ridge regression
on these gives one score per language.  Because the kernel is linear in the
sequences, landmarks and regression fold into one matrix, and a batch of
texts is scored by a single matrix product.

A long text has nearly every short sequence, whatever its language.  It is
therefore seen as the mean of consecutive pieces, which cover all of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.batches import read_table, text_slices
from folio.llm.grams import SLICE_BYTES, pieces, presence

ORDERS = (1, 2, 3, 4)
BITS = 13
PIECE_BYTES = 4096
#: Labelled texts of each language that the model is fitted on at most.
TEXTS_PER_LANGUAGE = 500
LANDMARKS = 256
RIDGE = 0.1
ROWS = 1024  # texts in one matrix product
UNDETERMINED = "und"


def kernel_rows(texts: pa.Array) -> np.ndarray:
    """For each text the mean of its pieces' sequences, weighted by length."""
    parts, owner, share = pieces(pc.utf8_lower(pc.fill_null(texts, "")), PIECE_BYTES)
    if len(parts) == len(texts):
        return presence(parts, ORDERS, BITS)
    rows = np.zeros((len(texts), 1 << BITS), np.float32)
    step = SLICE_BYTES // PIECE_BYTES
    for at in range(0, len(parts), step):
        seen = presence(parts.slice(at, step), ORDERS, BITS) * share[at : at + step, None]
        texts_met, first = np.unique(owner[at : at + step], return_index=True)
        rows[texts_met] += np.add.reduceat(seen, first)
    return rows


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # hashed sequences x languages

    def scores(self, texts: pa.Array) -> np.ndarray:
        return kernel_rows(texts) @ self.weights


def labelled_sample(labelled: DataFrame, texts: DataFrame, label: str, per_label: int) -> DataFrame:
    """``text`` and ``label`` of at most ``per_label`` texts of each label.

    ``labelled`` has the label and ``key``, the ``xxhash64`` of the text in
    ``texts``.  The choice is made by key, so it doesn't depend on how the table
    is split, and first in 16 parts of each label, so that no task orders all
    rows of a frequent one.  Texts are only read for the rows chosen.
    """
    picked = labelled.select(label, "key").distinct().withColumn("part", F.pmod("key", F.lit(16)))
    for parts in (["part"], []):
        order = F.row_number().over(Window.partitionBy(label, *parts).orderBy("key"))
        picked = picked.withColumn("n", order).where(F.col("n") <= per_label)
    rows = texts.select("text", F.xxhash64("text").alias("key"))
    # A bounded number of keys for each label.
    found = rows.join(F.broadcast(picked.select(label, "key")), "key")
    return found.dropDuplicates([label, "key"]).select("text", label)


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows that lack either are left out.

    The model is fitted on the driver on at most ``per_language`` texts of
    each language.
    """
    known = labelled.where("lang is not null and text is not null")
    keys = known.select("lang", F.xxhash64("text").alias("key"))
    sample = sorted(map(tuple, labelled_sample(keys, known, "lang", per_language).collect()))
    languages = sorted({lang for _, lang in sample})
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    rows = kernel_rows(pa.array([text for text, _ in sample], pa.large_string()))
    target = np.array([[lang == x for x in languages] for _, lang in sample], np.float64)
    chosen = np.random.default_rng(0).permutation(len(rows))[:LANDMARKS]
    landmarks = rows[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    good = values > 1e-6 * values[-1]
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = (rows @ landmarks.T) @ whiten
    ridge = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(languages, (landmarks.T @ (whiten @ ridge)).astype(np.float32))


def predict_languages(documents: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` (0 to 1).

    Whole texts count.  A null text, or one without any letter, is ``und``
    with score 0, as is every text if the model knows no language.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNDETERMINED])
        for batch in text_slices(batches, column, SLICE_BYTES, ROWS):
            texts = batch.column(column)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best = np.full(len(texts), len(model.languages))
            score = np.zeros(len(texts))
            if model.languages:
                scores = model.scores(texts)
                best[known] = scores.argmax(axis=1)[known]
                score[known] = np.clip(scores.max(axis=1), 0, 1)[known]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(best)), pa.array(score)], [*batch.schema.names, "lang_pred", "lang_score"]
            )

    kept = documents.drop("lang_pred", "lang_score")
    return kept.mapInArrow(predict, kept.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema)


def held_out(parts: int, part: int) -> Column:
    """Rows that no model may learn from, by a checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def detected_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    tested = held_out(4, 2)
    model = fit_languages(documents.where(~tested))
    found = predict_languages(documents.select(F.col("doc_id").cast("long"), "text", tested.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
