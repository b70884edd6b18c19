"""Find and cut windows of text that occur more than once in a corpus.

A window is ``size`` consecutive units (bytes or words) of one document. Every
window whose content also starts at another place is covered by a removal
span. Shipping all windows, or all suffixes, to where equal ones meet would
move hundreds of times the text, so windows travel in runs:

1. Each window is keyed by the smallest hash among its grams. Equal windows
   have equal keys, and neighbouring windows mostly share one, so a document
   becomes a few *runs*: consecutive windows with one key. Only a digest of
   each run is shuffled.
2. Keys that occur once cannot hold a repeat, unless the run repeats itself.
   Where all runs of a key have the
   same digest, they are copies of each other and repeat as a whole.
3. The remaining runs share a key but differ. One copy of each distinct run is
   fetched and handed, grouped by key, to a ``finder``, which indexes all
   their suffixes and says which windows repeat.
4. A key with more text than a finder should get at once, such as that of a
   phrase found in many different documents, is split: its runs go through the
   same steps again, keyed by longer grams. Equal windows agree on these too,
   while a gram longer than the phrase takes in what differs around it. Grams
   as long as a window leave only equal windows together.
5. The spans return to their documents, where they are merged and cut.

Aggregates combine in each task before they shuffle, so a passage shared by a
third of all documents costs one row per task. The joins on keys may be split
by adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import BYTE_CODES, SpanHashes, field_type, join_documents, keyed_texts, utf8_blocks, word_codes, word_spans
from starlens.session import cut_lineage

#: Gets the sequences of some runs, all runs of a key among them, and returns
#: for each position of their concatenation whether the window there repeats.
Finder = Callable[[list[np.ndarray], int], np.ndarray]

#: Units that are hashed at once; longer documents are cut into overlapping parts.
PART = 1 << 21
PLACE_BITS = 22
#: Bytes of runs from which on a finder gets no further key, and above which a key is split.
SHARD = 2 << 20
#: Runs, of some 50 bytes each, that may be broadcast to fetch their text.
FEW_RUNS = 200_000


@dataclass(frozen=True)
class Windows:
    """What is compared: windows of ``size`` units, keyed by grams of ``gram`` units.

    Texts that are ``coded`` hold units (word codes or bytes) instead of UTF-8.
    """

    words: bool
    size: int
    gram: int
    coded: bool = False

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence to compare and where each document starts in it."""
        if not self.words:
            return data, offsets
        if self.coded:
            return data.view(np.uint64), offsets // 8
        starts, ends, bounds = word_spans(data, offsets)
        return word_codes(data, starts, ends), bounds

    @property
    def dtype(self) -> type:
        return np.uint64 if self.words else np.uint8

    def finer(self) -> Windows:
        """The same windows keyed by longer grams, for texts that are runs."""
        return replace(self, gram=self.size - (self.size - self.gram) // 4, coded=True)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def window_runs(units: np.ndarray, bounds: np.ndarray, w: Windows) -> tuple[np.ndarray, ...]:
    """(start, number of windows, key, whether it may repeat itself) of each run.

    No run crosses a document's bounds. A run may hold one window twice only
    if the gram that gives its key occurs in it twice.
    """
    if len(units) < w.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    grams = SpanHashes(units if w.words else BYTE_CODES[units]).grams(w.gram)
    # The low bits hold the gram's place, so the first of equal grams is the smallest.
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = _sliding_min(grams & ~place | np.arange(len(grams), dtype=np.uint64), w.size - w.gram + 1)
    crossing = np.zeros(len(units) + 2, dtype=np.int32)
    ends = bounds[1:]
    np.add.at(crossing, np.maximum(ends - w.size + 1, bounds[:-1]), 1)
    np.add.at(crossing, ends, -1)
    inside = np.cumsum(crossing[: len(least)]) == 0
    moved = least[1:] != least[:-1]
    new = np.ones(len(least), dtype=bool)
    new[1:] = moved & ((least[1:] ^ least[:-1]) > place) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(least))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    # A run of one repeated character would be as long as its text.
    pieces = -(-counts // w.size)
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + step * w.size
    counts = np.minimum(np.repeat(counts, pieces) - step * w.size, w.size)
    moves = np.append(0, np.cumsum(moved))
    return starts, counts, grams[least[starts] & place], moves[starts + counts - 1] > moves[starts]


def _runs_of(batches: Iterator[pa.RecordBatch], w: Windows) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in utf8_blocks(batches):
        units, bounds = w.units(data, offsets)
        for a in range(0, max(len(units), 1), PART):
            part = units[a : a + PART + w.size - 1]
            starts, counts, keys, inner = window_runs(part, np.clip(bounds - a, 0, len(part)), w)
            if not len(starts):
                continue
            raw, width = memoryview(np.ascontiguousarray(part)).cast("B"), part.itemsize
            spans = zip((starts * width).tolist(), ((starts + counts + w.size - 1) * width).tolist())
            digests = np.fromiter((xxhash.xxh3_64_intdigest(raw[i:j]) for i, j in spans), np.uint64, len(starts))
            doc = np.searchsorted(bounds, starts + a, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(doc)),
                    rows.column(2).take(pa.array(doc)),
                    pa.array(starts + a - bounds[doc]),
                    pa.array(counts),
                    pa.array(keys.view(np.int64)),
                    pa.array(digests.view(np.int64)),
                    pa.array(inner),
                ],
                names=["doc_id", "text_hash", "start", "windows", "key", "digest", "inner"],
            )


def _contents(batches: Iterator[pa.RecordBatch], w: Windows) -> Iterator[pa.RecordBatch]:
    """Read the wanted runs out of their documents."""
    for rows, data, offsets in utf8_blocks(batches):
        units, bounds = w.units(data, offsets)
        wanted = rows.column(rows.schema.get_field_index("wanted"))
        fields = wanted.flatten()
        doc = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        starts = fields.field("start").to_numpy() + bounds[doc]
        ends = starts + fields.field("windows").to_numpy() + w.size - 1
        yield pa.RecordBatch.from_arrays(
            [
                fields.field("key"),
                fields.field("digest"),
                fields.field("copies"),
                pa.array([units[i:j].tobytes() for i, j in zip(starts.tolist(), ends.tolist())], pa.binary()),
            ],
            names=["key", "digest", "copies", "content"],
        )


def _found(rows: list[tuple], w: Windows, finder: Finder) -> pa.RecordBatch:
    """The window ranges that repeat in each run; runs with copies repeat as a whole."""
    runs = [np.frombuffer(r[3], dtype=w.dtype) for r in rows]
    repeated = finder(runs, w.size)
    out = []
    at = 0
    for (key, digest, copies, _), run in zip(rows, runs):
        n = len(run) - w.size + 1
        if copies > 1:
            out.append((key, digest, 0, n))
        elif repeated[at : at + n].any():
            edges = np.flatnonzero(np.diff(repeated[at : at + n].astype(np.int8), prepend=0, append=0))
            out += [(key, digest, i, j) for i, j in edges.reshape(-1, 2).tolist()]
        at += len(run)
    columns = list(zip(*out)) or [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), pa.int64()) for c in columns], names=["key", "digest", "first", "last"]
    )


def _shards(batches: Iterator[pa.RecordBatch], w: Windows, finder: Finder, shard: int) -> Iterator[pa.RecordBatch]:
    """Hand the runs, which come sorted by key, to the finder in shards of whole keys."""
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > shard and row[0] != rows[-1][0]:
                yield _found(rows, w, finder)
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield _found(rows, w, finder)


def repeated_spans(texts: DataFrame, w: Windows, finder: Finder, shard: int = SHARD) -> DataFrame:
    """Spans of units covered by repeated windows: (doc_id, text_hash, spans), one row per document with any.

    ``texts`` is (doc_id, text, text_hash). The spans of a document may overlap.
    A finder gets at most twice ``shard`` bytes and one run at once.
    """
    return (
        _repeats(texts, w, finder, shard)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def _repeats(texts: DataFrame, w: Windows, finder: Finder, shard: int) -> DataFrame:
    """(doc_id, text_hash, start, end) of ranges whose windows all repeat."""
    kind = field_type(texts, "doc_id")
    runs = texts.mapInArrow(
        lambda batches: _runs_of(batches, w),
        f"doc_id {kind}, text_hash bigint, start bigint, windows bigint, key bigint, digest bigint, inner boolean",
    )
    # Written out, so that the join below is between two plain shuffles, which
    # adaptive execution can split where a key is hot.
    shared = cut_lineage(
        runs.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("inner").alias("inner"),
            (F.min("digest") != F.max("digest")).alias("differ"),
        )
        .where("n > 1 or inner")
        .select("key", (F.col("differ") | F.col("inner")).alias("differ"))
    )
    hits = cut_lineage(runs.drop("inner").join(shared, "key"))
    whole = hits.where(~F.col("differ")).select(
        "doc_id", "text_hash", "start", (F.col("start") + F.col("windows") + (w.size - 1)).alias("end")
    )
    differing = hits.where("differ")
    distinct = differing.groupBy("key", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_hash", "start", "windows")).alias("at")
    )
    split = None
    # Under grams as long as a window, a key's runs repeat one window, so at most ``size`` of them differ.
    if w.gram < w.size:
        length = (F.col("at.windows") + (w.size - 1)) * np.dtype(w.dtype).itemsize
        large = cut_lineage(distinct.groupBy("key").agg(F.sum(length).alias("bytes")).where(F.col("bytes") > shard).select("key"))
        if not large.isEmpty():
            split = _split_repeats(_fetch(texts, distinct.join(large, "key"), w, few=FEW_RUNS), w, finder, shard)
            distinct = distinct.join(large, "key", "left_anti")
    contents = _fetch(texts, distinct, w)
    found = (
        contents.repartition("key")
        .sortWithinPartitions("key", "digest")
        .mapInArrow(
            lambda batches: _shards(batches, w, finder, shard), "key bigint, digest bigint, first bigint, last bigint"
        )
    )
    if split is not None:
        found = found.unionByName(split)
    partly = differing.join(found, ["key", "digest"]).select(
        "doc_id",
        "text_hash",
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last") + (w.size - 1)).alias("end"),
    )
    return whole.unionByName(partly)


def _fetch(texts: DataFrame, distinct: DataFrame, w: Windows, few: int = 0) -> DataFrame:
    """(key, digest, copies, content) of distinct runs, read out of the documents they lie in.

    With ``few``, the result is written out, and up to that many runs are sent
    to the documents, which then need no shuffle.
    """
    wanted = distinct.groupBy("at.doc_id", "at.text_hash").agg(
        F.collect_list(F.struct("key", "digest", "copies", "at.start", "at.windows")).alias("wanted")
    )
    if few:
        wanted = cut_lineage(wanted)
        if (wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0) <= few:
            wanted = F.broadcast(wanted)
    contents = join_documents(texts, wanted).select("text", "wanted")
    contents = contents.mapInArrow(
        lambda batches: _contents(batches, w), "key bigint, digest bigint, copies bigint, content binary"
    )
    return cut_lineage(contents) if few else contents


def _split_repeats(contents: DataFrame, w: Windows, finder: Finder, shard: int) -> DataFrame:
    """What ``_found`` returns, for runs whose keys have too much text to meet in one task."""
    runs = contents.select(F.col("key").alias("doc_id"), F.col("content").alias("text"), F.col("digest").alias("text_hash"))
    windows = (F.length("content") / np.dtype(w.dtype).itemsize).cast("bigint") - (w.size - 1)
    copied = contents.where("copies > 1").select("key", "digest", F.lit(0).cast("bigint").alias("first"), windows.alias("last"))
    return copied.unionByName(
        _repeats(runs, w.finer(), finder, shard).select(
            F.col("doc_id").alias("key"),
            F.col("text_hash").alias("digest"),
            F.col("start").alias("first"),
            (F.col("end") - (w.size - 1)).alias("last"),
        )
    )


def cut_repeats(docs: DataFrame, w: Windows, finder: Finder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_units, n_removed, n_spans, text) with repeated windows cut.

    ``text`` is what is left: the remaining bytes end to end, as binary since a
    cut may fall inside a character, or the remaining words joined by spaces.
    """
    texts = keyed_texts(docs, id_col, text_col)
    spans = repeated_spans(texts, w, finder)
    joined = join_documents(texts, spans, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(
        lambda batches: _cut(batches, w),
        f"doc_id {field_type(texts, 'doc_id')}, n_units bigint, n_removed bigint, n_spans bigint, text binary",
    )


def _cut(batches: Iterator[pa.RecordBatch], w: Windows) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in utf8_blocks(batches):
        if w.words:
            starts, ends, bounds = word_spans(data, offsets)
        else:
            bounds = offsets
        spans = rows.column(rows.schema.get_field_index("spans"))
        fields = spans.flatten()
        doc = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        depth = np.zeros(bounds[-1] + 1, dtype=np.int64)
        np.add.at(depth, fields.field("start").to_numpy() + bounds[doc], 1)
        np.add.at(depth, fields.field("end").to_numpy() + bounds[doc], -1)
        removed = np.cumsum(depth)[:-1] > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        joints = bounds[1:-1][bounds[1:-1] < len(removed)]
        begins[joints] = removed[joints]
        totals = [np.concatenate([[0], np.cumsum(x)]) for x in (removed, begins)]
        if w.words:
            raw = data.tobytes()
            kept = [
                b" ".join([raw[starts[k] : ends[k]] for k in (np.flatnonzero(~removed[i:j]) + i).tolist()])
                for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())
            ]
        else:
            kept = [data[i:j][~removed[i:j]].tobytes() for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(np.diff(bounds))]
            + [pa.array(np.diff(t[bounds])) for t in totals]
            + [pa.array(kept, pa.binary())],
            names=["doc_id", "n_units", "n_removed", "n_spans", "text"],
        )
