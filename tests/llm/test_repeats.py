"""Repeated byte and word passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starlens.llm.repeats import Windows, repeated_spans
from starlens.llm.suffix_arrays import cut_repeated_bytes, repeated_in_suffix_array, suffix_order
from starlens.llm.suffix_trees import cut_repeated_words, prefix_groups, repeated_in_suffix_trees, tree_of
from starlens.llm.text import keyed_texts


def _cut(sequences, size):
    """(units, removed, spans, what is left) of each sequence."""
    counts = Counter(tuple(s[k : k + size]) for s in sequences for k in range(len(s) - size + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for k in range(len(s) - size + 1):
            if counts[tuple(s[k : k + size])] > 1:
                gone[k : k + size] = [True] * size
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(s), sum(gone), spans, [x for x, g in zip(s, gone) if not g]))
    return out


def _texts(seed):
    rng = random.Random(seed)
    words = ["ab", "ba", "a", "b", "é", "abab"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(25)]
    texts += [texts[0], texts[1][3:], texts[2] + " " + texts[3], "a" * 300, "a " * 90, "", " \n ", None]
    return texts


@pytest.mark.parametrize("size", [8, 21])
def test_bytes_match_brute_force(table, size):
    texts = _texts(size)
    want = _cut([(t or "").encode() for t in texts], size)
    got = {r["doc_id"]: r for r in cut_repeated_bytes(table(list(enumerate(texts))), size).collect()}
    assert len(got) == len(texts)
    for i, (n, removed, spans, left) in enumerate(want):
        r = got[i]
        assert (r["n_units"], r["n_removed"], r["n_spans"], bytes(r["text"])) == (n, removed, spans, bytes(left)), i


@pytest.mark.parametrize("size", [3, 7])
def test_words_match_brute_force(table, size):
    texts = _texts(size)
    want = _cut([(t or "").encode().split() for t in texts], size)
    got = {r["doc_id"]: r for r in cut_repeated_words(table(list(enumerate(texts))), size).collect()}
    for i, (n, removed, spans, left) in enumerate(want):
        r = got[i]
        assert (r["n_units"], r["n_removed"], r["n_spans"], bytes(r["text"])) == (n, removed, spans, b" ".join(left)), i


@pytest.mark.parametrize("words", [False, True])
@pytest.mark.parametrize("shared", [12, 39])
def test_a_phrase_in_many_documents_is_split(table, words, shared):
    rng = random.Random(shared)
    size, shard = 40, 8000 if words else 1000
    letters = "abcdefghijklmnopqrstuvwxyz"
    phrase = rng.choices(letters, k=shared)
    texts = [[*rng.choices(letters, k=60), *phrase, *rng.choices(letters, k=60)] for _ in range(150)]
    texts += [texts[0][30:], texts[1][5:110], texts[2], ["a"] * 130]
    find = repeated_in_suffix_trees if words else repeated_in_suffix_array

    def bounded(runs, size):
        assert sum(r.nbytes for r in runs) <= 2 * shard + 2 * size * runs[0].itemsize
        return find(runs, size)

    docs = keyed_texts(table([(i, (" " if words else "").join(t)) for i, t in enumerate(texts)]))
    got = {r["doc_id"]: r["spans"] for r in repeated_spans(docs, Windows(words, size, 5), bounded, shard).collect()}
    for i, (_, removed, _, _) in enumerate(_cut(texts, size)):
        assert len({k for a, b in got.get(i, []) for k in range(a, b)}) == removed, i


def test_odd_rows(odd, table):
    for operator in (cut_repeated_bytes, cut_repeated_words):
        rows = operator(odd, 3).collect()
        assert len(rows) == odd.count()
        assert {r["n_removed"] == r["n_units"] for r in rows if r["doc_id"] == 4} == {True}
        assert operator(table([]), 3).collect() == []


def test_suffix_order_in_memory_and_on_disk():
    rng = np.random.default_rng(3)
    for budget in (0, 1 << 20):
        for _ in range(60):
            s = np.append(rng.integers(1, 4, rng.integers(1, 50)), 0).astype(np.uint8)
            assert suffix_order(s, 1000, budget).tolist() == sorted(range(len(s)), key=lambda i, s=s: s[i:].tobytes())


@pytest.mark.parametrize("finder", [repeated_in_suffix_array, repeated_in_suffix_trees])
def test_finders_agree_with_counting(finder):
    rng = np.random.default_rng(5)
    for _ in range(100):
        size = int(rng.integers(2, 7))
        runs = [rng.integers(0, 3, rng.integers(size, 25)).astype(np.uint8) for _ in range(rng.integers(1, 5))]
        counts = Counter(r[i : i + size].tobytes() for r in runs for i in range(len(r) - size + 1))
        want = [i + size <= len(r) and counts[r[i : i + size].tobytes()] > 1 for r in runs for i in range(len(r))]
        assert finder(runs, size).tolist() == want


def test_longer_prefixes_split_what_does_not_fit():
    rng = np.random.default_rng(7)
    size, leaves = 6, 10
    words = np.append(rng.integers(1, 4, 3000), np.zeros(size, dtype=np.int64))
    suffixes = np.arange(3000 - size)
    groups = list(prefix_groups(words, suffixes, size, leaves))
    tree = {int(s): k for k, g in enumerate(groups) for s in g}
    assert len(tree) == sum(map(len, groups))
    windows = Counter(tuple(words[s : s + size]) for s in suffixes)
    homes = {}
    for s in suffixes.tolist():
        window = tuple(words[s : s + size])
        if windows[window] > 1:
            assert homes.setdefault(window, tree[s]) == tree[s]
    for g in groups:
        assert len(g) < 2 * leaves or len({tuple(words[s : s + size]) for s in g}) == 1


@pytest.mark.parametrize("leaves", [1, 4, 1000])
def test_trees_of_any_size_find_the_same(leaves):
    rng = np.random.default_rng(leaves)
    for _ in range(50):
        runs = [rng.integers(0, 3, rng.integers(5, 25)).astype(np.uint64) for _ in range(4)]
        assert (repeated_in_suffix_trees(runs, 5, leaves) == repeated_in_suffix_trees(runs, 5)).all()


def test_nodes_lie_where_neighbouring_leaves_part():
    words = np.array([2, 1, 3, 2, 1, 4, 2, 1, 3] + [0] * 9)
    order, depth = tree_of(words, np.array([0, 3, 6]), np.array([9, 6, 3]))
    assert (order.tolist(), depth.tolist()) == ([6, 0, 3], [3, 2])
