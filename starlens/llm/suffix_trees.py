"""Cut every word of a corpus that lies in a word passage found elsewhere, by suffix trees.

The text that can hold repeated passages is gathered in shards (see
``repeats``). A shard's suffixes are split by their prefixes: by the first
word, and where too many suffixes share it, by as many further words as it
takes until each group fits in memory. Each group gets its own suffix tree,
small groups side by side in one. An internal node of a tree is a passage that
several suffixes start with; those at least as deep as a window are repeats.

A repeat is maximal if no word can be added at either end. The tree gives the
longest agreement to the right. Where the words to the left agree too, the
longer passage lies in the tree of another prefix, so only leaves with
different words before them are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from starlens.llm.repeats import Windows, cut_repeats

#: Suffixes from which on a tree gets no further prefix, and above which a prefix is made longer.
LEAVES = 1 << 15


def prefix_groups(words: np.ndarray, suffixes: np.ndarray, size: int, leaves: int = LEAVES) -> Iterator[np.ndarray]:
    """Split suffixes into groups that share no prefix of ``size`` words with each other.

    A group holds all suffixes of one or more prefixes, less than twice
    ``leaves`` in all, unless more than that share a whole window. A suffix
    that is alone with its prefix repeats nothing and is left out.
    """
    todo = [(suffixes, 0)]
    while todo:
        group, depth = todo.pop()
        if depth == size:
            yield group
            continue
        lead = words[group + depth]
        order = np.argsort(lead, kind="stable")
        group, lead = group[order], lead[order]
        first = np.flatnonzero(np.append(True, lead[1:] != lead[:-1]))
        count = np.diff(first, append=len(group))
        todo += [(group[i : i + n], depth + 1) for i, n in zip(first[count > leaves].tolist(), count[count > leaves].tolist())]
        fits = (count > 1) & (count <= leaves)
        group, count = group[np.repeat(fits, count)], count[fits]
        tree = (np.cumsum(count) - count) // leaves
        ends = np.cumsum(count)[np.flatnonzero(np.diff(tree, append=-1))]
        yield from np.split(group, ends)[:-1]


def tree_of(words: np.ndarray, suffixes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix tree of a group: its leaves in order, and the depth of the node where each meets the next one.

    ``room`` is how many words each suffix has; nodes lie no deeper.
    """
    text = words[suffixes[:, None] + np.arange(room.max())]
    # Big-endian numbers sort like their bytes.
    order = np.argsort(text.astype(text.dtype.newbyteorder(">")).view(f"S{text.itemsize * text.shape[1]}").ravel(), kind="stable")
    text, room = text[order], room[order]
    differ = text[1:] != text[:-1]
    depth = np.where(differ.any(axis=1), differ.argmax(axis=1), text.shape[1])
    return suffixes[order], np.minimum(depth, np.minimum(room[1:], room[:-1]))


def repeated_in_suffix_trees(runs: list[np.ndarray], size: int, leaves: int = LEAVES) -> np.ndarray:
    """For each position of the runs' concatenation, whether the window there has an equal one elsewhere."""
    lengths = np.array([len(r) for r in runs])
    known, ids = np.unique(np.concatenate(runs), return_inverse=True)
    # A 0 ends each run, so that no passage goes on in the next one; more zeros let the last suffixes be read in full.
    words = np.zeros(lengths.sum() + len(runs) + lengths.max(), dtype=np.min_scalar_type(len(known)))
    run = np.repeat(np.arange(len(runs)), lengths)
    place = np.arange(len(ids)) + run
    words[place] = ids + 1
    room = np.zeros(len(words), dtype=np.int64)
    room[place] = np.cumsum(lengths)[run] - np.arange(len(ids))
    edge = np.zeros(len(words), dtype=np.int64)
    for group in prefix_groups(words, np.flatnonzero(room >= size), size, leaves):
        order, depth = tree_of(words, group, room[group])
        a, b = order[:-1], order[1:]
        # The first word of a run has a 0 before it, and nothing to its left to agree on.
        maximal = (depth >= size) & ((words[a - 1] != words[b - 1]) | (words[a - 1] == 0))
        for start in (a[maximal], b[maximal]):
            np.add.at(edge, start, 1)
            np.add.at(edge, start + depth[maximal] - size + 1, -1)
    return np.cumsum(edge)[place] > 0


def cut_repeated_words(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each word covered by a ``size``-word window whose words also start elsewhere in the corpus.

    Returns one row per input row: (doc_id, n_units, n_removed, n_spans, text),
    counted in words, ``text`` being the remaining words joined by one space
    (UTF-8, as binary). Windows are judged on the input and never cross
    documents; occurrences in the same document count, overlapping ones too.
    All copies go, the first one included. NULL text has no words; repeated
    rows count as copies. Other columns are ignored.
    """
    return cut_repeats(docs, Windows(words=True, size=size, gram=min(5, size)), repeated_in_suffix_trees, id_col, text_col)
