"""Find benchmark items, also slightly changed ones, inside documents.

Texts are compared word by word. If at most ``max_edits`` of an item's words are
changed, some words in a row are not. So an item is only looked for where a
document has ``GRAM`` words in a row in common with it, which loses nothing.

From these words on, document and item are embedded by a random walk: the walk
reads the current word at each step and moves on or stays, as a coin drawn from
the step and the word decides. Two texts that differ by few insertions,
deletions and replacements so give sequences that differ in few places
(Chakraborty, Goldenberg and Koucky). A few places soon after the common words
are compared, where edits have not added up yet however long the item is, in as
many independent repetitions as the target recall asks for. Where any
repetition agrees, the whole item is verified by exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import LOWER, SpanHashes, field_type, mixed, texts_of, utf8_blocks, word_codes, word_spans

#: Words in a row that an item with the allowed edits still shares with its original.
GRAM = 3
#: Items below this many words must occur unchanged.
SHORT = 6
#: Walk steps compared in each repetition, and the range they are drawn from. Common words are passed before it, on average.
SAMPLED = 2
STEPS = range(3 * GRAM, 3 * GRAM + 16)
#: The share of equal steps expected for the most distant matches.
AGREEMENT = 0.5
#: Follows the last word of a text.
END = np.uint64(1)
COIN = np.uint64(0x9E3779B97F4A7C15)
#: Places that are walked from at once.
WALKED = 1 << 14
#: Characters of benchmark items that are sent to all tasks at once; more are searched in several passes.
ITEM_CHARS = 32 << 20


def words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    return word_codes(LOWER[data], starts, ends)


def max_edits(words: int, similarity: float) -> int:
    """Edits allowed in an item; few enough that ``GRAM`` words in a row stay."""
    edits = int((1 - similarity) * words + 1e-9)
    while edits and (words - edits) < (GRAM - 1) * (edits + 1) + 1:
        edits -= 1
    return 0 if words < SHORT else edits


@dataclass(frozen=True)
class Items:
    """Benchmark items as word codes, and where the grams that lead to them occur.

    An edit changes at most ``GRAM`` grams, so an item with ``max_edits`` edits
    still has one of any ``GRAM * max_edits + 1`` of its grams. Those that occur
    least often among all items are taken.
    """

    ids: list
    #: The words of all items end to end, and where each item starts.
    words: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(rows: list[tuple], similarity: float) -> Items:
        rows = [(i, w) for i, w in ((i, words_of(text)) for i, text in rows) if len(w)]
        own = [SpanHashes(w).grams(min(GRAM, len(w))) for _, w in rows]
        grams = np.concatenate([np.zeros(0, np.uint64), *own])
        item = np.repeat(np.arange(len(own)), [len(g) for g in own])
        offset = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in own)])
        _, inverse, n = np.unique(grams, return_inverse=True, return_counts=True)
        rarest = np.lexsort((offset, n[inverse], item))
        wanted = np.array([GRAM * max_edits(len(w), similarity) + 1 for _, w in rows], dtype=int)
        kept = rarest[offset < wanted[item]] if len(rows) else rarest
        order = kept[np.argsort(grams[kept], kind="stable")]
        words = np.concatenate([np.zeros(0, np.uint64), *(w for _, w in rows)])
        bounds = np.cumsum([0, *(len(w) for _, w in rows)])
        return Items([i for i, _ in rows], words, bounds, grams[order], item[order], offset[order])


def walk(texts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The words that random walks over some texts read at the given steps.

    ``texts`` has a row of word codes for each text, filled up with ``END``;
    ``steps`` is (text, repetition, sample), and so is the result. All texts of
    a repetition share its coins.
    """
    out = np.full(steps.shape, END)
    at = np.zeros(steps.shape[:2], dtype=np.int64)
    rows = np.arange(len(texts))[:, None]
    repetition = mixed(np.arange(1, steps.shape[1] + 1, dtype=np.uint64))
    for step in range(int(steps.max(initial=-1)) + 1):
        here = texts[rows, at]
        np.copyto(out, here[:, :, None], where=steps == step)
        coin = mixed(repetition + np.uint64(step))
        at += ((here ^ coin) * COIN >> np.uint64(63)).astype(np.int64)
        np.minimum(at, texts.shape[1] - 1, out=at)
    return out


def sampled_steps(recall: float) -> np.ndarray:
    """The steps compared in each repetition: (repetition, sample)."""
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLED))
    return np.random.default_rng(8).integers(STEPS.start, STEPS.stop, (repeats, SAMPLED))


def read_on(codes: np.ndarray, start: np.ndarray, step: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Rows of up to ``length`` codes from each start on, backwards where ``step`` is -1, filled up with ``END``."""
    k = np.arange(STEPS.stop + 1)
    places = np.where(k < length[:, None], start[:, None] + step[:, None] * k, len(codes))
    return np.append(codes, END)[places]


def nearest_ends(regions: np.ndarray, item: np.ndarray, free_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """(edit distance, end) of the part of each region that is closest to the item.

    The part may start anywhere if ``free_start``, else at the region's start.
    """
    width = np.arange(regions.shape[1] + 1)
    row = np.tile(np.zeros_like(width) if free_start else width, (len(regions), 1))
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = i
        new[:, 1:] = np.minimum(row[:, :-1] + (regions != word), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - width, axis=1) + width
    end = row.argmin(axis=1)
    return row[np.arange(len(row)), end], end


def find_in_block(
    codes: np.ndarray, bounds: np.ndarray, items: Items, steps: np.ndarray, similarity: float
) -> Iterator[tuple]:
    """(text, item, start word, end word, distance) of the best match of each item in each text of a block."""
    hashes = SpanHashes(codes)
    sizes = np.diff(items.bounds)
    tried = []
    for size in range(1, GRAM + 1):
        if len(codes) < size or size < GRAM and sizes.min() >= GRAM:
            continue
        grams = hashes.grams(size)
        first = np.searchsorted(items.grams, grams)
        at = np.flatnonzero(items.grams[np.minimum(first, len(items.grams) - 1)] == grams)
        first = first[at]
        n = np.searchsorted(items.grams, grams[at], side="right") - first
        place = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        tried.append(np.stack([items.item[place], np.repeat(at, n), items.offset[place], np.full(len(place), size)]))
    if not tried:
        return
    item, at, offset, size = np.hstack(tried)
    text = np.searchsorted(bounds, at, side="right") - 1
    # Words in a row that are all common lead to the same start; one place is enough for them.
    _, once = np.unique(np.stack([item, text, at - offset]), axis=1, return_index=True)
    item, at, offset, size, text = (x[once] for x in (item, at, offset, size, text))
    start, stops = np.maximum(at - offset, bounds[text]), bounds[text + 1]
    # The longer part of the item is read: to its end, or back to its start.
    ahead, back = sizes[item] - offset, offset + size
    step = np.where(ahead >= back, 1, -1)
    shift = np.where(step > 0, 0, size - 1)
    length = np.maximum(ahead, back)
    inside = np.where(step > 0, stops - at, at + size - bounds[text])
    near = np.zeros(len(item), dtype=bool)
    for own in np.array_split(np.arange(len(item)), 1 + len(item) // WALKED):
        compared = np.broadcast_to(steps, (len(own), *steps.shape))
        here = read_on(codes, (at + shift)[own], step[own], np.minimum(length, inside)[own])
        there = read_on(items.words, (items.bounds[item] + offset + shift)[own], step[own], length[own])
        near[own] = (walk(here, compared) == walk(there, compared)).all(axis=2).any(axis=1)
    item, text, start = item[near], text[near], start[near]
    padded = np.append(codes, END)

    def cut(starts: np.ndarray, lengths: np.ndarray, stops: np.ndarray) -> np.ndarray:
        places = starts[:, None] + np.arange(lengths.max() + 1)
        return padded[np.where(places < np.minimum(starts + lengths, stops)[:, None], places, len(codes))]

    for k in np.unique(item).tolist():
        words = items.words[items.bounds[k] : items.bounds[k + 1]]
        edits = max_edits(len(words), similarity)
        own = item == k
        # Places that start within one length of the item are verified together.
        cell = (start[own] - bounds[text[own]]) // len(words)
        (texts, _), first, group = np.unique(np.stack([text[own], cell]), axis=1, return_index=True, return_inverse=True)
        begins, last = np.full(len(first), len(codes)), np.zeros(len(first), dtype=np.int64)
        np.minimum.at(begins, group, start[own])
        np.maximum.at(last, group, start[own])
        begins = np.maximum(begins - edits, bounds[texts])
        distance, end = nearest_ends(cut(begins, last + len(words) + edits - begins, bounds[texts + 1]), words, True)
        best = np.lexsort((begins, distance, texts))
        best = best[np.append(True, texts[best][1:] != texts[best][:-1])]
        best = best[distance[best] <= edits]
        for t, d, stop in zip(texts[best].tolist(), distance[best].tolist(), (begins + end)[best].tolist()):
            back = codes[max(bounds[t], stop - len(words) - edits) : stop][::-1]
            _, length = nearest_ends(back[None, :], words[::-1], False)
            yield t, k, stop - int(length[0]) - int(bounds[t]), stop - int(bounds[t]), d


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, start, end, distance) for each document and benchmark item found in it.

    An item is found where the document's words, without regard to the case of
    A-Z, can be made equal to the item's by edits of at most 1 - ``similarity``
    of its words. The closest place is reported, in words, the end exclusive,
    with its number of edits. Unchanged items are always found, changed ones
    with probability ``recall`` or better. Items of fewer than six words must
    be unchanged; items without words, and NULL ones, match nothing, nor do
    NULL and empty documents. Repeated rows on either side are each reported.
    Other columns are ignored.

    Items are sent to all tasks in passes of at most ``ITEM_CHARS`` characters.
    """
    texts = texts_of(docs, id_col, text_col)
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + 2 * size // ITEM_CHARS if size > ITEM_CHARS else 1
    kinds = field_type(texts, "doc_id"), field_type(items, "item_id")
    steps = sampled_steps(recall)
    found = None
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        held = docs.sparkSession.sparkContext.broadcast(Items.of([tuple(r) for r in own.collect()], similarity))

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            items = held.value
            for rows, data, offsets in utf8_blocks(batches):
                starts, ends, bounds = word_spans(data, offsets)
                if not len(items.grams) or not len(starts):
                    continue
                codes = word_codes(LOWER[data], starts, ends)
                columns = list(zip(*find_in_block(codes, bounds, items, steps, similarity))) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0).take(pa.array(columns[0], pa.int64())),
                        pa.array([items.ids[k] for k in columns[1]], item_type),
                        *(pa.array(c, pa.int64()) for c in columns[2:]),
                    ],
                    names=["doc_id", "item_id", "start", "end", "distance"],
                )

        item_type = own.limit(0).toArrow().schema.field("item_id").type
        part = texts.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, start bigint, end bigint, distance bigint")
        found = part if found is None else found.unionByName(part)
    return found
