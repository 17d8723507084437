"""Contamination, sharding, secrets, language and quality of small documents."""

import random
import re
import string
import tempfile
import zlib
from collections import Counter

import pyarrow.parquet as pq

from folio.llm import contamination, language, quality, secrets, sharding

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_contamination_equals_brute_force(spark, make_documents, odd_rows, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 300)  # several passes over the index
    rng = random.Random(2)
    pool = ["alpha", "beta", "gamma", "délta"]
    items = [(i, " ".join(rng.choices(pool, k=k))) for i, k in enumerate([0, 1, 2, 5, 13, 20, 30, 30])] + [(8, None), (7, "fox jumps over")]
    rows = odd_rows + [(50 + i, " ".join(rng.choices(pool, k=15)) + "; " + (items[rng.randrange(1, 8)][1]).upper()) for i in range(40)]
    want = Counter()
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            asked = words(item)
            n = min(13, len(asked))
            windows = {tuple(asked[i : i + n]) for i in range(len(asked) - n + 1)} if n else set()
            for i in range(len(own) - n + 1 if windows else 0):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        want[doc_id, len(own), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(own)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contamination(make_documents(rows), benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in found) == want
    assert not any(r.n_hit for r in contamination.contamination(make_documents(rows), benchmark.limit(0)).collect())


def test_word_index_has_small_row_groups(spark, tmp_path):
    rows = spark.range(0, 20, 1, 1).selectExpr("id as doc_id", "concat('text ', id) as text")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)  # one segment for each text
    try:
        contamination.write_index(rows, str(tmp_path / "index"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    groups = [m.row_group(i).num_rows for m in found for i in range(m.num_row_groups)]
    assert sum(groups) == 20 and max(groups) <= 4


def test_word_index_has_small_rows(spark, tmp_path):
    rows = spark.range(0, 8, 1, 1).selectExpr("id as doc_id", "repeat('some words ', 50000) as text")
    contamination.write_index(rows, str(tmp_path / "index"))
    sizes = [sum(r.doc_words) for r in spark.read.parquet(str(tmp_path / "index")).collect()]
    assert sum(sizes) == 8 * 100_000 and max(sizes) <= 200_000


def test_tolerance_finds_altered_passages(spark, make_documents):
    documents = make_documents([(1, "one two three extra four five six"), (2, "six five four three two one")])
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    path = tempfile.mkdtemp(prefix="folio-index-") + "/index"
    contamination.write_index(documents, path)
    index = spark.read.parquet(path)
    assert contamination.find_passages(index, items).count() == 0
    assert contamination.find_passages(index, items, tolerance=1).count() > 0


def test_shards_are_even_and_gapless(spark, make_documents, odd_rows):
    rows = odd_rows[:6] + [(100 + i, "x" * (i % 50)) for i in range(2000)]
    slotted = sharding.with_slots(make_documents(rows), slots=256).persist()
    loads = sharding.slot_loads(slotted)
    first = sharding.balanced_map(loads, 8, slots=256)
    path = tempfile.mkdtemp(prefix="folio-map-")
    placed = sharding.assign_shards(slotted, sharding.save_map(spark, path, first, 1)).collect()
    assert len(placed) == len(rows)
    sizes, places = Counter(), {}
    for r in placed:
        sizes[r.shard] += r["size"]
        places.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    # A further shard takes slots from the others; few move besides.
    second = sharding.balanced_map(loads, 9, first, slots=256)
    assert sum(second[s] != first[s] for s in first) < len(first) / 4
    sharding.save_map(spark, path, second, 2)
    assert dict(map(tuple, sharding.load_map(spark, path, 1).collect())) == first


def test_new_rows_fit_a_saved_shard_map(spark, make_documents):
    old = sharding.with_slots(make_documents([(i, "old") for i in range(50)]))
    path = tempfile.mkdtemp(prefix="folio-map-")
    slot_map = sharding.save_map(spark, path, sharding.balanced_map(sharding.slot_loads(old)), 1)
    new = sharding.with_slots(make_documents([(i, "new") for i in range(1000, 1400)]))
    placed = sharding.assign_shards(new, slot_map).collect()
    assert len(placed) == 400
    assert len({r.shard for r in placed}) == sharding.SHARDS


def test_secrets(make_documents):
    # All credentials here are made up for the test.
    key, opaque = "AKIA" + "Z9" * 8, "Ab3+" * 10
    texts = [
        f"id {key} and key {opaque}",
        f"only {opaque}",
        "see https://example.org/path",
        "https://example.org/path password = 'hunter22'",
        "token=abc token: abcdef PASSWORD='x.y-z_/'",
        "é " + "0a" * 12 + " " + "0a" * 11,
        None,
        "",
        f"DB_USER=admin {opaque}",
        f"User: admin {opaque}",
    ]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(make_documents(list(enumerate(texts)))).collect()}
    assert found[0] == [("access", 3, 23), ("opaque", 32, 72)]
    assert found[1] == found[2] == found[6] == found[7] == []
    assert [k for k, _, _ in found[3]] == ["endpoint", "assign"]
    assert found[4] == [("assign", 10, 23), ("assign", 24, 41)]
    assert found[5] == [("hex", 2, 26)]
    assert found[8] == [("account", 3, 13), ("opaque", 14, 54)]
    assert found[9] == [("account", 0, 11), ("opaque", 12, 52)]


def invented(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))


def test_language_held_out(make_documents, odd_rows):
    rng = random.Random(9)
    kinds = {"aa": ["la", "mi", "so"], "bb": ["krz", "szt", "wy"], "gg": ["λο", "γι", "κα"]}
    langs = [rng.choice(list(kinds)) for _ in range(400)]
    rows = [(i, invented(rng, kinds[x], rng.randint(3, 40))) for i, x in enumerate(langs)]
    model = language.fit_languages(make_documents(rows[:250], langs[:250]))
    found = {r.doc_id: r for r in language.predict_languages(make_documents(rows[250:]), model).collect()}
    assert sum(found[i].lang_pred == langs[i] for i, _ in rows[250:]) >= 0.97 * 150
    odd = language.predict_languages(make_documents(odd_rows), model).collect()
    assert {r.lang_pred for r in odd if r.doc_id in (2, 3, 4)} == {"und"}
    assert all(0 <= r.lang_score <= 1 for r in odd)
    untaught = language.fit_languages(make_documents(rows[:5]))
    assert {r.lang_pred for r in language.predict_languages(make_documents(rows[:5]), untaught).collect()} == {"und"}


def test_language_of_long_texts(make_documents):
    # Made-up languages: the same letters, each with its own frequencies.
    rng = random.Random(3)
    letters = string.ascii_lowercase + " "
    kinds = {lang: [rng.random() ** 2 + 0.01 for _ in letters] for lang in ("aa", "bb", "cc")}

    def text(lang, n):
        return "".join(rng.choices(letters, kinds[lang], k=n))

    langs = [lang for lang in kinds for _ in range(60)]
    model = language.fit_languages(make_documents([(i, text(x, 1000)) for i, x in enumerate(langs)], langs))
    sizes = (2_000, 50_000, 3_000_000)
    rows = [((lang, n), text(lang, n)) for lang in kinds for n in sizes]
    found = language.predict_languages(make_documents([(i, t) for i, (_, t) in enumerate(rows)]), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, ((lang, _), _) in enumerate(rows)}
    assert min(r.lang_score for r in found) > 0.5


def test_quality_held_out(spark, make_documents, odd_rows):
    rng = random.Random(8)
    good = [i % 3 > 0 for i in range(300)]
    texts = [invented(rng, ["la", "mi", "so", "te"], 40) for _ in good]
    rows = [(i, t if g else t.upper().replace(" ", "!! ")) for i, (t, g) in enumerate(zip(texts, good))]
    documents = make_documents(rows)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels.where("doc_id < 200"))
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(documents, model).collect()}
    assert all((scores[i] >= 0.5) == good[i] for i in range(200, 300))
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(make_documents(odd_rows), model).collect())


def test_slot_checksum_is_that_of_the_text(make_documents):
    row = sharding.with_slots(make_documents([(1, "é")])).first()
    assert (row["size"], row.text_crc32) == (18, zlib.crc32("é".encode()))
