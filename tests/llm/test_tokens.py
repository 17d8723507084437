"""Tokenizing, packing and the token store against the tokenizer itself."""

import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from folio.llm import packing, token_store
from folio.llm.tokens import TextEncoder, load_definition


def expected_ids(text, encoder=TextEncoder(load_definition(None))):
    whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*whole, packing.END_ID], "<u4")


def test_encoder_equals_the_tokenizer(odd_rows):
    encoder = TextEncoder(load_definition(None))
    assert encoder.by_piece and encoder.words
    texts = [t for _, t in odd_rows] + ["a<|endoftext|> <|ENDOFTEXT|>", "ΣΑΣ. İx ½ ǅ ẞ", "éa ́b", "'s. ,.. a.,"]
    rng = random.Random(9)
    letters = [*"abzAZéÉßÿøñ'.,!9_-", "ﬁ", "İ", "µ", "ª", "×", "e\u0301", " ", "\n", "\xa0", "\x1d", "漢"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids == expected_ids(text)[:-1].tobytes()


def test_best_fit_fills_bins():
    rng = random.Random(3)
    sizes = np.array([rng.randint(1, 100) for _ in range(500)])
    bins = packing.best_fit(sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(500))
    assert max(sizes[b].sum() for b in bins) <= 100
    # Best fit, longest first, needs at most 11/9 of the fewest bins, and one.
    assert len(bins) <= 11 / 9 * max(-(-sizes.sum() // 100), (sizes > 50).sum()) + 1


def test_packing_places_every_id_once(odd, odd_rows):
    rows = packing.pack_documents(odd, capacity=64, slack=2).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    want = Counter()
    for doc_id, text in odd_rows:
        ids = expected_ids(text)
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            want[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want


def test_packing_an_empty_table(odd):
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_levels_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    for ids in (np.array([], "<u4"), np.array([0], "<u4"), rng.integers(0, 2 ** rng.integers(1, 32, 5000)).astype("<u4")):
        levels = token_store.to_levels(ids)
        assert (token_store.from_levels(levels) == ids).all()
        assert [token_store.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_store_round_trip(spark, odd, odd_rows):
    path = tempfile.mkdtemp(prefix="folio-tokens-") + "/store"
    token_store.write_tokens(odd, path, segment_tokens=50)
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((i, tuple(expected_ids(t).tolist())) for i, t in odd_rows)
    assert [r.doc_id or 0 for r in rows] == sorted(i or 0 for i, _ in odd_rows)
    everything = [i for r in rows for i in r.ids]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    for position in (0, 7, len(everything) - 1):
        assert token_store.read_token(spark, path, position) == everything[position]


def test_store_of_an_empty_table(spark, odd):
    path = tempfile.mkdtemp(prefix="folio-tokens-") + "/store"
    token_store.write_tokens(odd.limit(0), path)
    assert token_store.read_tokens(spark, path).count() == 0
