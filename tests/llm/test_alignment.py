"""Alignment of two tokenizers against a plain version of its definition."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from folio.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
BYTES.encode_special_tokens = True

# Made up for the test: white space of all kinds, marks that a tokenizer may
# change, names of special tokens and of bytes.
PARTS = ["word", "Word,", "naïve", " ", "  ", "\n", "\t", "\xa0", "漢字", "🙂", "▁", "'s", "<s>", "<0x41>", "<|endoftext|>", "ﬁ", "\x00", "x" * 50, "1234"]


@pytest.fixture(scope="module")
def tokenizers():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as g:
        return alignment.TokenizerPair(f.read(), g.read())


def token_bytes(tokenizers, text):
    """Ids and bytes of both tokenizers; none if the text isn't given back."""
    spaced = (" " + (text or "")).encode()
    encoded = BYTES.encode(spaced.decode(), add_special_tokens=False)
    a, at = [], 0
    for i in encoded.ids:
        a.append((i, spaced[at : at + int(tokenizers.a_sizes[i])]))
        at += int(tokenizers.a_sizes[i])
    b = [(i, tokenizers.b_bytes[i].as_py()) for i in tokenizers.b.encode(text or "")]
    return (a, b) if text and b"".join(x for _, x in b) == spaced else ([], [])


def expected(tokenizers, rows):
    documents, held = [], Counter()
    for doc_id, text in rows:
        groups, a_end, b_end = [([], [])], 0, 0
        a, b = map(list, token_bytes(tokenizers, text))
        n_a, n_b = len(a), len(b)
        while a or b:
            if a_end <= b_end:
                i, x = a.pop(0)
                groups[-1][0].append(i)
                a_end += len(x)
            else:
                i, x = b.pop(0)
                groups[-1][1].append(i)
                b_end += len(x)
            if a_end == b_end:
                groups.append(([], []))
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        held.update(links.keys())
        documents.append((doc_id, n_a, n_b, groups[:-1], links))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    found = Counter()
    for doc_id, n_a, n_b, groups, links in documents:
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(n for p, n in links.items() if held[p] == most[p[0]])
        total = sum(n * held[p] for p, n in links.items())
        digest = hashlib.sha256(shown.encode()).hexdigest() if shown else ""
        found[doc_id, n_a, n_b, len(groups), links.total(), best, total, digest] += 1
    return found, {(i, j): (n, n == most[i]) for (i, j), n in held.items()}


def test_words_are_encoded_alike_in_any_context(tokenizers):
    rng = random.Random(5)
    texts = ["".join(rng.choices([p for p in PARTS if p != "▁"], k=rng.randint(1, 12))) for _ in range(3000)]
    for text, words in zip(texts, alignment.split_words(pa.array(texts)).to_pylist()):
        assert " ".join(words) == text
        a, b = tokenizers.encode(pa.array(words))
        assert a.flatten().to_pylist() == BYTES.encode(" " + text, add_special_tokens=False).ids
        assert b.flatten().to_pylist() == tokenizers.b.encode(text)


@pytest.mark.parametrize("block_bytes", [300, 1 << 24])
def test_alignment_equals_its_definition(make_documents, tokenizers, odd_rows, block_bytes):
    rng = random.Random(6)
    rows = [(i, " ".join("".join(rng.choices(PARTS, k=rng.randint(1, 3))) for _ in range(rng.randint(1, 30)))) for i in range(100, 160)]
    rows += [(i, t if t is None or len(t) < 1000 else t[:3000]) for i, t in odd_rows]
    aligned, pairs = alignment.align_tokenizers(make_documents(rows), block_bytes=block_bytes)
    documents, table = expected(tokenizers, rows)
    assert Counter(map(tuple, aligned.collect())) == documents
    assert {(r.a, r.b): (r.documents, r.best) for r in pairs.collect()} == table


def test_alignment_of_an_empty_table(odd):
    aligned, pairs = alignment.align_tokenizers(odd.limit(0))
    assert aligned.count() == 0 and pairs.count() == 0


def test_blocks_have_small_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "scratch_path", lambda spark, name: str(tmp_path / name))
    rows = spark.range(0, 20, 1, 1).selectExpr("id as doc_id", "concat('text ', id) as text")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)  # with the size below, one block for each text
    try:
        aligned, _ = alignment.align_tokenizers(rows, block_bytes=1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = [pq.ParquetFile(f).metadata for f in (tmp_path / "alignment").glob("*.parquet")]
    groups = [m.row_group(i).num_rows for m in found for i in range(m.num_row_groups)]
    assert sum(groups) == 20 and max(groups) <= 4
    assert aligned.count() == 20


def test_words_are_aligned_in_small_slices(tokenizers, monkeypatch):
    """The memory of a task follows the slice, and the result doesn't."""
    texts = pa.array([" ".join(f"{7919 * i % 100003:x}" for i in range(at, at + 500)) for at in range(0, 20000, 500)])
    sizes, align_words = [], alignment.align_words

    def noted(words, pair):
        sizes.append(len(words))
        return align_words(words, pair)

    def block():
        row = alignment._align_block(pa.array(range(len(texts))), texts, tokenizers, 0).to_pylist()[0]
        return row["counts"], row["digests"], sorted(map(tuple, (p.values() for p in row["pairs"])))

    monkeypatch.setattr(alignment, "align_words", noted)
    sliced = block()
    assert max(sizes) <= 10_000 < sum(sizes)
    monkeypatch.setattr(alignment, "WORDS_AT_ONCE", 1 << 20)
    assert block() == sliced
