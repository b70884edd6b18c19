"""Spelling variants, collocations and quality scores, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from starlens.llm import neighbours, spelling
from starlens.llm.collocations import find_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _variants(texts, min_length=5, min_count=3):
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    words = {w: n for w, n in words.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("block", [3, 4096])
def test_spelling_variants_match_brute_force(table, monkeypatch, block):
    monkeypatch.setattr(spelling.near_forms, "__defaults__", (block,))
    rng = random.Random(4)
    pool = ["".join(rng.choices("abÉé", k=rng.randint(4, 8))) for _ in range(300)]
    texts = [" ,1".join(rng.choices(pool, k=200)) for _ in range(20)] + [None, "", "×÷×÷×÷ " * 4, "ABABA÷ababa ababa"]
    got = spelling.spelling_variants(table(list(enumerate(texts))))
    assert {tuple(r) for r in got.collect()} == _variants(texts)


def test_spelling_follows_forms_to_the_root(table):
    texts = ["spellling " * 3 + "spelling " * 6 + "speling " * 12 + "spelin " * 24 + "other " * 3]
    got = {r["word"]: r["root"] for r in spelling.spelling_variants(table([(1, texts[0])])).collect()}
    assert got == dict.fromkeys(["spellling", "spelling", "speling", "spelin"], "spelin") | {"other": "other"}


def test_words_of_a_long_text_are_not_cut(table, monkeypatch):
    monkeypatch.setattr("starlens.llm.vocabulary.PART", 7)
    texts = ["abcdefghijklm nopqr " * 5 + "s" * 40 + " été-sous-marin"] * 3
    got = spelling.count_words(table(list(enumerate(texts))))
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{5,}", t))
    assert {tuple(r) for r in got.collect()} == set(words.items())


def _collocations(rows, limit, min_count):
    grams = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                grams[lang or "und"].update(zip(*(words[k:] for k in range(size))))
    out = set()
    for lang, n in grams.items():
        total = sum(c for g, c in n.items() if len(g) == 1)
        candidates = {g: c for g, c in n.items() if len(g) > 1 and c >= min_count}
        found = []
        for g, a in candidates.items():
            inside = (c for h, c in candidates.items() if len(h) > len(g) and any(h[i : i + len(g)] == g for i in range(4)))
            if 100 * max(inside, default=0) < 80 * a:
                score, k = min((2_000_000 * a // (n[g[:k]] + n[g[k:]]), k) for k in range(1, len(g)))
                found.append((-score, -a, " ".join(g), n[g[:k]], n[g[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:limit], 1):
            out.add((lang, rank, phrase, -a, left, right, total, -score))
    return out


@pytest.mark.parametrize("limit", [3, 15, 2000])
def test_collocations_match_brute_force(spark, limit):
    rng = random.Random(limit)
    pool = ["New", "york", "Of", "the", "the", "the", "a", "a", "é", "x-ray", "1"]
    fixed = ["new york of the", "of the a", "x-ray a 1", "é é é"]
    rows = []
    for k in range(60):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(pool) for _ in range(40)]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(p + rng.choice("   \t\t.\n") for p in parts)))
    rows += [("en", None), ("de", ""), ("de", "one"), (None, "...")]
    docs = spark.createDataFrame([(k, *r, 1) for k, r in enumerate(rows)], "doc_id int, lang string, text string, words int")
    got = {tuple(r) for r in find_collocations(docs, limit=limit, min_count=5).collect()}
    assert got == _collocations(rows, limit, 5)


def test_collocations_of_odd_and_no_rows(odd, table):
    assert find_collocations(odd).collect() == []
    assert {r["phrase"] for r in find_collocations(odd, min_count=2).collect()} == {"same words here"}
    assert find_collocations(table([])).collect() == []
    assert spelling.spelling_variants(odd).collect() == []
    assert spelling.spelling_variants(table([])).collect() == []


def _texts(rng, good):
    pool = "the of and to in is that it was for on are as with his they be at one have".split()
    if good:
        return " ".join(rng.choices(pool, k=80)).capitalize() + "."
    return rng.choice([" ".join(w + "$$#" for w in rng.choices(pool, k=60)), " ".join([rng.choice(pool)] * 70)])


def test_quality_of_held_out_texts(spark):
    rng = random.Random(9)
    rows = [(k, _texts(rng, k % 3 > 0), int(k % 3 > 0)) for k in range(400)]
    docs = spark.createDataFrame([(k, t, q, 0) for k, t, q in rows], "doc_id int, text string, label int, score int")
    model = neighbours.fit(docs.where("doc_id >= 100"), "label")
    scores = {r["doc_id"]: r["score"] for r in neighbours.score_quality(docs, model).collect()}
    right = [(scores[k] >= 0.5) == bool(q) for k, _, q in rows if k < 100]
    assert sum(right) >= 98
    assert all(0 <= x <= 1 for x in scores.values())


def test_quality_of_odd_and_no_rows(odd, table):
    nothing = neighbours.fit(table([]), "kept")
    assert {r["score"] for r in neighbours.score_quality(odd, nothing).collect()} == {0.0}
    model = neighbours.fit(odd, "spans")
    scores = neighbours.score_quality(odd, model).collect()
    assert len(scores) == odd.count()
    assert [r["score"] for r in scores if r["doc_id"] == 2] == [0.0]
    assert neighbours.score_quality(table([]), model).collect() == []


def test_features_of_a_long_text_are_those_of_its_parts(monkeypatch):
    import numpy as np

    data = np.frombuffer(("some text that is long " * 30 + "été").encode(), np.uint8)
    offsets = np.array([0, 100, 100, 102, len(data)])
    whole = neighbours.gram_counts(data, offsets)
    monkeypatch.setattr(neighbours, "PART", 11)
    assert (neighbours.gram_counts(data, offsets) == whole).all()
    assert whole.sum(axis=1).tolist() == [98, 0, 0, len(data) - 104]
