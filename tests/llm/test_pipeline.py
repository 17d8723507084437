"""The pipeline on a small, made-up corpus whose table has further columns with
names that the operators use themselves."""

import random
import tempfile
from collections import Counter

import corpus_pipeline
import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, lang_score string, "
    "_doc_id string, _text_hash string, _hash string, _stays string, n_lines string, n_removed string, hash string"
)
WORDS = {
    "en": "the river and old house was with many people that went over hills for bread while rain fell on stone".split(),
    "de": "der fluss und das alte haus war mit vielen leuten die über hügel gingen für brot während regen auf stein fiel".split(),
}


def sentence(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    texts = [(i, "\n".join(sentence(rng, lang, 14) for _ in range(6)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    passage = sentence(rng, "en", 30)
    near = texts[0][1].split(" ")
    near[40] = "meadow"
    texts += [
        (100, None, "en"),
        (101, "", None),
        (102, " 123 \n", None),
        (103, texts[4][1], "en"),  # an exact copy
        (103, texts[4][1], "en"),  # and a repeated row
        (104, " ".join(near), "en"),
        (105, passage, "en"),
        (106, sentence(rng, "de", 20000), None),
    ]
    rows = [(i, t, lang, "s", 0, *"abcdefghi") for i, t, lang in texts]
    folder = tempfile.mkdtemp(prefix="folio-pipeline-")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, passage


def test_stages_keep_columns_and_clean_documents(spark, corpus):
    folder, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = tempfile.mkdtemp(prefix="folio-stage-") + "/docs"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        rows = docs.collect()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert all(tuple(r)[5:] == tuple("abcdefghi") for r in rows)
        found[name] = Counter(r.doc_id for r in rows)
    first, lines, near, clean = found.values()
    assert not {100, 101, 102} & first.keys() and first[103] == 2 and first[106] == 1
    assert lines == first
    assert max(near.values()) == 1 and len(near) >= 78
    assert 105 in near and 105 not in clean
    assert near.keys() - clean.keys() == {105}


def test_whole_pipeline(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus[0]).collect()
    assert len({r.doc_id for r in rows}) >= 78
    ends = Counter()
    for r in rows:
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096
