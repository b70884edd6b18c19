"""Encode texts with a byte-level BPE tokenizer, remembering the ids of words already seen.

Such a tokenizer splits a text before it merges anything, and it always splits
before a space or line end that a word follows, and before a mark that ends a
word. So a text's ids are those of its words, each with the space or line end
before it, end to end. The tokenizer library encodes each word when it is
first seen, which is several times faster than encoding running text. A worker
process keeps its words from task to task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered at a time, about 200 bytes each. As many older ones are kept while they are in use.
CACHE_WORDS = 500_000
#: Words that are encoded in one call.
CALL_WORDS = 100
#: Marks that are a token of their own where they end a word.
MARKS = ".,;:!?"


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to tasks; ``path`` defaults to a file in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    settings = json.loads(content)
    split = settings["pre_tokenizer"] or {}
    if settings["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError("only byte-level tokenizers without normaliser or prefix space are supported")
    return content


class WordEncoder:
    """Encodes texts to little-endian ids of type ``dtype``.

    The name of a special token in a text is that token, as it is by default in
    the library, or ordinary text if ``special_as_text``.
    """

    def __init__(self, content: str, special_as_text: bool = False):
        # Tasks already run side by side; threads of their own would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.encode_special_tokens = special_as_text
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        # The tokens that start with a space or a line end, by how the vocabulary writes them.
        self._starts = {}
        for sign, written in ((" ", "Ġ"), ("\n", "Ċ")):
            self._starts[sign] = np.zeros(self.size, dtype=bool)
            self._starts[sign][[i for token, i in vocabulary.items() if token.startswith(written)]] = True
        self._marks = dict(zip(MARKS, (x.tobytes() for x in self._ids(list(MARKS)))))
        self._words: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype) for x in found]

    def _encode_words(self, words: list[str], sign: str) -> None:
        """Learn words that follow a space, or that begin with a line end."""
        before = sign if sign == " " else ""
        calls = [before + before.join(words[i : i + CALL_WORDS]) for i in range(0, len(words), CALL_WORDS)]
        if calls:
            ids = np.concatenate(self._ids(calls))
            raw, cuts = ids.tobytes(), (np.flatnonzero(self._starts[sign][ids]) * self.dtype.itemsize).tolist()
            self._words.update(zip(words, map(raw.__getitem__, map(slice, cuts, [*cuts[1:], len(raw)])), strict=True))

    def _missing(self, words: list[str]) -> list[str]:
        """The words that are not remembered; older ones in use are kept."""
        new = [w for w in words if w not in self._words]
        if self._older:
            self._words.update([(w, self._older[w]) for w in new if w in self._older])
            new = [w for w in new if w not in self._words]
        return new

    def _learn(self, words: list[str]) -> None:
        """Words that are empty or end in white space may merge with what follows; they get None."""
        known, marks = self._words, self._marks
        plain, marked = [], []
        for w in self._missing(words):
            (marked if w[-1:] in marks and w[-2:-1].isalnum() else plain).append(w)
        known.update(dict.fromkeys(plain))
        plain += self._missing(list(dict.fromkeys([w[:-1] for w in marked])))
        new = [w for w in plain if w and not w[-1].isspace()]
        self._encode_words([w for w in new if w[0] != "\n"], " ")
        self._encode_words([w for w in new if w[0] == "\n"], "\n")
        known.update([(w, known[w[:-1]] + marks[w[-1]]) for w in marked])

    def encode(self, texts: list[str] | pa.Array) -> Iterator[bytes]:
        """The ids of each text. Python only sees the distinct words; Arrow finds them and joins their ids."""
        if len(self._words) > CACHE_WORDS:
            self._words, self._older = {}, self._words
        kind = pa.large_string()
        texts = texts.cast(kind) if isinstance(texts, pa.Array) else pa.array(texts, kind)
        # A line end begins a word. After a space it leaves an empty word between them.
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        words = pc.list_element(split, 0).to_pylist()
        others = pc.list_slice(split, 1)
        coded = others.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        ids = pa.array(list(map(self._words.__getitem__, distinct)), pa.large_binary()).take(coded.indices)
        # A text with a word that got None is None as a whole.
        joined = pc.binary_join(pa.ListArray.from_arrays(others.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()
        for text, word, first, rest in zip(texts, words, self._ids(words), joined, strict=True):
            if rest is None or not word or word[-1].isspace():  # white space next to white space
                yield self._ids([text.as_py()])[0].tobytes()
            else:
                yield first.tobytes() + rest


@lru_cache(maxsize=1)
def word_encoder(content: str, special_as_text: bool = False) -> WordEncoder:
    """The encoder for a tokenizer file's content, kept by the process."""
    return WordEncoder(content, special_as_text)
