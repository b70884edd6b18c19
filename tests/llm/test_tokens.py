"""Token files and packing: exact round trips against the tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starlens.llm import tokens
from starlens.llm.packing import hilbert_keys, pack
from starlens.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from starlens.llm.tokens import WordEncoder, tokenizer_file

TEXTS = [
    "Plain words, and more words.", "", None, " leading", "trailing ", "two  spaces", "tab\t tab", "line\n next", "\n \n x",
    "it's we'll 12 345 67", "a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y <|endoftext|>.", "été 中文   \U0001f600", "   ", "a" * 3000, "x \n", "end\n",
]


@pytest.fixture(scope="module")
def content():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file()


@pytest.fixture(scope="module")
def plain(content):
    tokenizer = Tokenizer.from_str(content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_running_text(content, plain):
    rng = random.Random(1)
    parts = ["a", "Word", " ", "  ", "\n", "\t", ".", "'s", "9", "é", " "]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(parts, k=12)) for _ in range(500)]
    encoder = WordEncoder(content)
    for _ in range(2):
        got = [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)]
        assert got == [plain(t) for t in texts]


def test_arrow_texts_encode_like_lists_with_few_words_remembered(content, plain, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_WORDS", 8)
    texts = [t or "" for t in TEXTS] + ["one, two", "one two.", "two\none", "one", "x one  two"]
    encoder = WordEncoder(content)
    whole = pa.array(texts)
    for block in (whole, whole.slice(3, 9), pa.array(["", "alone"]), whole.slice(0, 0), whole):
        got = [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(block)]
        assert got == [plain(t) for t in block.to_pylist()]


def test_rank_coding_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 1000):
        ranks = (rng.random(n) * 2.0 ** rng.integers(0, 33, n)).astype(np.uint32)
        control, data = encode_ranks(ranks)
        assert len(control) == -(-n // 4)
        assert decode_ranks(control, data, n).tolist() == ranks.tolist()


def test_token_files_round_trip(spark, table, tmp_path, content, plain):
    docs = [(7 * k % 101, t) for k, t in enumerate(TEXTS * 3)]
    write_token_files(table(docs), str(tmp_path / "ids"), content, end_id=0)
    start = 0
    rows = {r["doc_id"]: r for r in read_token_files(spark, str(tmp_path / "ids")).collect()}
    for doc, text in sorted(docs):
        ids = [*plain(text), 0]
        assert np.frombuffer(rows[doc]["ids"], "<u4").tolist() == ids
        assert rows[doc]["start"] == start
        start += len(ids)


def test_token_files_of_odd_and_no_rows(spark, odd, table, tmp_path, content):
    write_token_files(odd, str(tmp_path / "odd"), content)
    assert read_token_files(spark, str(tmp_path / "odd")).count() == odd.count()
    write_token_files(table([]), str(tmp_path / "none"), content)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3)])
def test_hilbert_curve_visits_neighbours(dimensions, bits):
    cells = np.array(list(np.ndindex(*[1 << bits] * dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_loses_and_pads_nothing(table, odd, content, plain):
    docs = list(enumerate(TEXTS * 4))
    by_doc, by_sequence = {}, {}
    for r in pack(table(docs), content, length=64, end_id=1).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        by_doc.setdefault(r["doc_id"], []).append((r["start"], ids))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], len(ids)))
    for doc, text in docs:
        pieces = sorted(by_doc[doc])
        assert [x for _, ids in pieces for x in ids] == [*plain(text), 1]
        assert [start for start, _ in pieces] == [sum(len(p) for _, p in pieces[:k]) for k in range(len(pieces))]
    for pieces in by_sequence.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= 64 and end & (end - 1) == 0
    assert pack(odd, content).select("doc_id").distinct().count() == 8
    assert pack(table([]), content).collect() == []


def test_special_tokens_may_be_text(content):
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    text = "a <|endoftext|> b"
    got = next(WordEncoder(content, special_as_text=True).encode([text]))
    assert np.frombuffer(got, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_plain_word_is_encoded_as_in_running_text(content, plain):
    """Letters of many scripts, with and without marks."""
    letters = [chr(c) for c in [*range(0x41, 0x250), 0x3B1, 0x430, 0x5D0, 0x4E2D, 0x1D7D8] if not chr(c).isspace()]
    texts = [f"x {a}{b}{mark} y" for a, b in zip(letters, letters[7:]) for mark in ("", ".", ",", "?!")]
    encoder = WordEncoder(content)
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)] == [plain(t) for t in texts]
