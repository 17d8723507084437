"""Exact, near and line duplicates against brute force."""

import random
import re
import string
from collections import Counter

from folio.llm import exact_dedup, line_dedup, near_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def runs(text, n=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1) if words else 0))


def edited_texts(seed, n):
    """Made-up texts, some of them copies with a few words replaced."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            copy = rng.choice(texts).split()
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.randint(3, 150))))
    return texts


def test_exact_duplicates(odd, odd_rows):
    same = Counter((t or "").translate(LOWER) for _, t in odd_rows)
    for largest, best in ((True, max), (False, min)):
        found = exact_dedup.exact_duplicates(odd, largest).collect()
        assert len(found) == len(odd_rows)
        assert sum(r.kept for r in found) == len(same)
        assert sorted(r.group_size for r in found) == sorted(same[(t or "").translate(LOWER)] for _, t in odd_rows)
        assert {r.keep_id for r in found if r.doc_id in (2, 3)} == {best(2, 3)}
    assert exact_dedup.exact_duplicates(odd.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(make_documents, odd_rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)  # so that clusters are cut into blocks
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(edited_texts(1, 150))]
    sets = [runs(t) for _, t in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if a == b or len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicates(make_documents(rows)).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == Counter((i, n) for (i, _), n in zip(rows, links))
    least = {g: min((i is None, i or 0) for (i, _), h in zip(rows, group) if h == g) for g in set(group)}
    want = Counter((i, None if least[g][0] else least[g][1]) for (i, _), g in zip(rows, group))
    assert Counter((r.doc_id, r.class_id) for r in found) == want
    assert sum(r.stays for r in found) == len(set(group))


def test_near_duplicates_without_an_id(make_documents):
    text = " ".join(f"word{i}" for i in range(100))
    found = near_duplicates.near_duplicates(make_documents([(None, text), (1, text + " more")])).collect()
    assert [(r.n_links, r.class_id) for r in found] == [(1, 1), (1, 1)]


def test_near_duplicates_of_an_empty_table(odd):
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_prefixes_shorten_until_the_recall_is_met():
    for threshold in (0.5, 0.8, 0.95):
        length = near_duplicates.prefix_length(threshold)
        assert length == 1 or 1 - (1 - threshold**length) ** near_duplicates.TREES >= near_duplicates.RECALL


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_within_the_edits_go(make_documents):
    rng = random.Random(4)
    lines = ["".join(rng.choices("abé ", k=rng.randint(22, 30))).strip() or "x" for _ in range(25)]
    for _ in range(80):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "q"])
        lines.append("".join(line))
    texts = [(i, "\n".join(lines[i * 5 : i * 5 + 5])) for i in range(21)]
    for edits in (1, 2):
        kept, earlier = [], []
        for doc_id, text in texts:
            for line in text.split("\n"):
                bare = line.strip(" \t\r")
                near = any(
                    bare == e or min(len(bare), len(e)) >= 20 and distance(bare, e) <= edits for e in earlier
                )
                if not near or not bare:
                    kept.append((doc_id, line))
                earlier.append(bare)
        found = line_dedup.deduplicate_lines(make_documents(texts), edits=edits).collect()
        got = [(r.doc_id, line) for r in found for line in r.text.split("\n") if line or r.n_lines == r.n_removed + 1]
        assert sorted(x for x in got if x[1]) == sorted(x for x in kept if x[1])


def test_line_dedup_keeps_rows_and_columns(odd, odd_rows):
    cleaned = line_dedup.deduplicate_lines(odd)
    assert cleaned.columns == [*odd.columns, "n_lines", "n_removed"]
    rows = cleaned.collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in odd_rows)
    assert [r.text for r in rows if r.doc_id == 2] == [None]
    assert line_dedup.deduplicate_lines(odd.limit(0)).count() == 0


def word_distance(a, b):
    """Edits between two lists of words, by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_long_lines_with_changed_words_go(make_documents):
    """Against all pairs; the lines are made up from few words, so that many
    share runs of words, and altered by up to a fifth."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
    lines = [rng.choices(words, k=rng.choice([22, 25, 40, 90, 150])) for _ in range(12)]
    for _ in range(90):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(1, max(2, len(line) // 7))):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], [rng.choice(words)]])
        lines.append(line)
    lines = [line for line in lines if len(line) >= line_dedup.long_words(1) + 1]
    stay = [
        all(word_distance(line, e) > max(2, min(len(line), len(e)) // 10) for e in lines[:i]) for i, line in enumerate(lines)
    ]
    assert 20 < sum(stay) < len(lines) - 20
    documents = make_documents([(i, " ".join(line)) for i, line in enumerate(lines)])
    found = line_dedup.deduplicate_lines(documents, by_words=True).collect()
    assert {r.doc_id for r in found if not r.n_removed} == {i for i, s in enumerate(stay) if s}
