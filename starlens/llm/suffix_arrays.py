"""Cut every byte of a corpus that lies in a passage found elsewhere, by suffix sorting.

Repeated passages of at least ``size`` bytes are neighbours in the suffix
array. The text that can hold them is gathered in shards (see ``repeats``),
and each shard's suffixes are sorted by induction: only suffixes that start a
rise after a fall are sorted themselves, through the order of the substrings
between them, and all others are induced from them in two sweeps over queues
that are ordered by leading byte. Shards are small enough to be sorted in
memory. A queue is one range of a single array, which alone can be kept in a
disk-backed file when it is over budget.

Neighbours share a window when the first ``size`` bytes agree. So the sort
need not order suffixes beyond that depth, and common-prefix values beyond it
are not needed either.
"""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import DataFrame

from starlens.llm.repeats import Windows, cut_repeats
from starlens.llm.text import BYTE_CODES, SpanHashes

#: Bytes that one queue array may take in memory; larger ones are disk-backed.
QUEUE_BYTES = 256 << 20


def _queue(n: int, budget: int) -> np.ndarray:
    """An int32 array of n entries, in an unnamed spill file of the task when over budget."""
    if 4 * n <= budget:
        return np.empty(n, dtype=np.int32)
    with tempfile.TemporaryFile() as spill:
        return np.memmap(spill, dtype=np.int32, mode="w+", shape=(n,))


def _rising(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one. The last symbol is unique and smallest."""
    step = np.flatnonzero(s[1:] != s[:-1])
    rising = np.ones(len(s), dtype=bool)
    rising[:-1] = np.repeat(s[step] < s[step + 1], np.diff(step, prepend=-1))
    return rising


def _induced(s: np.ndarray, rising: np.ndarray, stars: np.ndarray, budget: int) -> np.ndarray:
    """Order all suffixes, given the order of the star suffixes by their first symbols at least."""
    counts = np.bincount(s, minlength=256)
    ends = np.cumsum(counts)
    heads = ends - counts
    used = np.flatnonzero(counts).tolist()
    queue = _queue(len(s), budget)
    star_at = np.searchsorted(s[stars], np.arange(257))
    fill = heads.copy()

    def push(batch: np.ndarray, kind: bool, step: int) -> None:
        before = batch[batch > 0] - 1
        before = before[rising[before] == kind]
        lead = s[before]
        order = np.argsort(lead, kind="stable")
        before, lead = before[order], lead[order]
        n = np.bincount(lead, minlength=256)
        rank = np.arange(len(lead)) - np.repeat(np.cumsum(n) - n, n)
        if step > 0:
            queue[fill[lead] + rank] = before
        else:
            queue[fill[lead] - 1 - rank] = before
        fill[:] += step * n

    for c in used:
        done = heads[c]
        while done < fill[c]:  # a suffix may induce others into its own queue
            batch, done = np.array(queue[done : fill[c]]), fill[c]
            push(batch, False, 1)
        push(stars[star_at[c] : star_at[c + 1]], False, 1)
    falling_end = fill.copy()
    fill[:] = ends
    queue[0] = len(s) - 1
    for c in used[:0:-1]:
        done = ends[c]
        while done > fill[c]:
            batch, done = np.array(queue[fill[c] : done][::-1]), fill[c]
            push(batch, True, -1)
        push(np.array(queue[heads[c] : falling_end[c]][::-1]), True, -1)
    return queue


def _ranks_to_depth(names: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes of a name sequence by their first ``depth`` names at least, doubling the depth."""
    n = len(names)
    rank, reach = names.astype(np.int64) + 1, 1
    while True:
        if reach >= depth or rank.max() >= n:
            return np.argsort(rank)
        pair = rank * np.int64(n + 2)
        pair[:-reach] += rank[reach:]
        order = np.argsort(pair)
        new = np.ones(n, dtype=np.int64)
        new[1:] = pair[order[1:]] != pair[order[:-1]]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(new)
        reach *= 2


def suffix_order(s: np.ndarray, depth: int, budget: int = QUEUE_BYTES) -> np.ndarray:
    """Positions of ``s`` in the order of their suffixes' first ``depth`` symbols at least.

    ``s`` holds unsigned bytes and ends with its only 0.
    """
    if len(s) < 2:
        return np.arange(len(s), dtype=np.int32)
    rising = _rising(s)
    stars = (np.flatnonzero(rising[1:] & ~rising[:-1]) + 1).astype(np.int32)
    if len(stars) > 1:
        # The first induction sorts the substrings between stars; equal ones get one name.
        is_star = np.zeros(len(s), dtype=bool)
        is_star[stars] = True
        order = _induced(s, rising, stars[np.argsort(s[stars], kind="stable")], budget)
        order = np.concatenate([c[is_star[c]] for c in np.array_split(order, 1 + len(s) // (1 << 22))])
        number = np.searchsorted(stars, order)
        ends = np.minimum(np.append(stars[1:], len(s) - 1)[number] + 1, len(s))
        content = SpanHashes(BYTE_CODES[s]).at(order, ends)
        names = np.empty(len(stars), dtype=np.int64)
        names[number] = np.cumsum(np.append(0, content[1:] != content[:-1]))
        # Two stars are at least two symbols apart.
        stars = stars[_ranks_to_depth(names, depth // 2 + 2)]
    return _induced(s, rising, stars, budget)


def repeated_in_suffix_array(runs: list[np.ndarray], size: int) -> np.ndarray:
    """For each position of the runs' concatenation, whether the window there has an equal one elsewhere."""
    lengths = np.array([len(r) for r in runs])
    s = np.zeros(lengths.sum() + len(runs) + 1, dtype=np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    open_ = np.zeros(len(s), dtype=bool)
    for at, run in zip(starts.tolist(), runs):
        s[at : at + len(run)] = run + np.uint8(2)  # UTF-8 has no byte over 0xF4
        s[at + len(run)] = 1
        open_[at : at + len(run) - size + 1] = True
    order = suffix_order(s, size)
    order = order[open_[order]]
    windows = SpanHashes(BYTE_CODES[s]).at(order, order + size)
    same = windows[1:] == windows[:-1]
    repeated = np.zeros(len(s), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    keep = np.ones(len(s), dtype=bool)
    keep[starts + lengths] = False
    keep[-1] = False
    return repeated[keep]


def cut_repeated_bytes(docs: DataFrame, size: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each byte covered by a ``size``-byte string that also starts elsewhere in the corpus.

    Returns one row per input row: (doc_id, n_units, n_removed, n_spans, text),
    counted in UTF-8 bytes, ``text`` being the remaining bytes as binary.
    Windows are judged on the input and never cross documents; overlapping
    occurrences count, and so do occurrences in the same document. All copies
    go, the first one included. NULL and short texts come back unchanged, NULL
    as empty; repeated rows count as copies. Other columns are ignored.
    """
    return cut_repeats(docs, Windows(words=False, size=size, gram=min(32, size)), repeated_in_suffix_array, id_col, text_col)
