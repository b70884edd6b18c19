"""Count the words of a corpus, whatever characters words are made of."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from starlens.llm.text import LOWER, spans_inside, word_codes

#: Bytes whose words are hashed at once; longer texts are cut between words.
PART = 1 << 21


def _parts(member: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``PART`` bytes that cut no word."""
    start = 0
    while start < len(member):
        end = min(start + PART, len(member))
        if end < len(member) and member[end - 1]:
            rest = member[end:]
            step = int(rest.argmin())
            end = len(member) if rest[step] else end + step
        yield start, end
        start = end


def lowered_words(
    data: np.ndarray, offsets: np.ndarray, belongs: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit code of each word, and how many words lie before each text of a block.

    ``belongs`` says which bytes belong to words. Codes disregard the case of A-Z.
    """
    member = belongs(data)
    found = []
    for a, b in _parts(member):
        starts, ends, _ = spans_inside(member[a:b], np.clip(offsets, a, b) - a)
        found.append((starts + a, ends + a, word_codes(LOWER[data[a:b]], starts, ends)))
    starts, ends, codes = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    return starts, ends, codes, np.searchsorted(starts, offsets)


def distinct_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """First place, number of occurrences and lower-cased text of each distinct code."""
    _, first, n = np.unique(codes, return_index=True, return_counts=True)
    texts = [LOWER[data[i:j]].tobytes().decode() for i, j in zip(starts[first].tolist(), ends[first].tolist())]
    return first, n, texts
