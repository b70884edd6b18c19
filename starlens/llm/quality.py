"""Quality rules: keep documents whose characters and words are distributed as in real text.

Language references are learned from the corpus itself: for each language, the
shares of character classes and of its commonest words. A document is compared
with every reference by Jensen-Shannon distance and judged by the nearest one,
so a label that names another known language does no harm. A language with too
few words to learn from has no reference; its documents are not measured
against other languages. An unlabelled document is taken to be in such a
language if no reference fits but its letters, taken as one class, are mixed
with capitals, digits and marks as in real text. Short texts scatter more, so each distance is only
judged from a minimum length on. Simple counts (repeated word windows, too few
words) come first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import IS_SPACE, LOWER, SpanHashes, field_type, mixed, utf8_blocks, word_codes, word_spans
from starlens.session import cut_lineage

#: Character classes: lower case, capitals, digits, white space, marks within sentences, other marks, beyond ASCII.
CLASSES = 7
CLASS_OF = np.full(256, 5, dtype=np.int64)
CLASS_OF[ord("a") : ord("z") + 1] = 0
CLASS_OF[ord("A") : ord("Z") + 1] = 1
CLASS_OF[ord("0") : ord("9") + 1] = 2
CLASS_OF[IS_SPACE] = 3
CLASS_OF[list(b".,;:!?'\"()-")] = 4
CLASS_OF[0x80:] = 6
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: The classes when small letters of all scripts are one.
SHAPE = np.array([0, 1, 2, 3, 4, 5, 0])

#: A word is common in a language from this share of its words on, so each has at most 200.
COMMON_SHARE = 1 / 200
#: A language gets a reference from this many words on; a common word then occurs ten times or more.
LANGUAGE_WORDS = 2000
#: Counts and distances that are held at once when documents are compared with the references.
CELLS = 1 << 22


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    texts = len(offsets) - 1
    doc = np.repeat(np.arange(texts), np.diff(offsets))
    first = ~CONTINUATION[data]
    return np.bincount(doc[first] * CLASSES + CLASS_OF[data[first]], minlength=texts * CLASSES).reshape(-1, CLASSES)


def _by_shape(counts: np.ndarray) -> np.ndarray:
    return np.stack([counts[:, SHAPE == k].sum(axis=1) for k in range(SHAPE.max() + 1)], axis=1)


def learn_references(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, tuple]:
    """For each language, its character-class counts, number of words, and common words with their counts.

    A first pass finds the words that may be common: each task reports only
    words that are at least half as frequent in a block as a common word must be
    overall, with the number of words in those blocks. At most 400 words of a
    language can then still be common, and a second pass counts them exactly.
    """

    def run(batches: Iterator[pa.RecordBatch], wanted: dict[str, list] | None) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, int] = defaultdict(int)
        for rows, data, offsets in utf8_blocks(batches):
            langs = rows.column(0).to_pylist()
            starts, ends, bounds = word_spans(data, offsets)
            codes = word_codes(LOWER[data], starts, ends).view(np.int64)
            classes = _class_counts(data, offsets) if wanted is None else None
            for lang in set(langs):
                own = [i for i, x in enumerate(langs) if x == lang]
                words = np.concatenate([codes[bounds[i] : bounds[i + 1]] for i in own])
                found, n = np.unique(words, return_counts=True)
                if wanted is None:
                    for k, count in enumerate(classes[own].sum(axis=0).tolist()):
                        sums[lang, "class", k] += count
                    sums[lang, "words", 0] += len(words)
                    often = n >= len(words) * COMMON_SHARE / 2
                    for code in found[often].tolist():
                        sums[lang, "seen", code] += len(words)
                else:
                    often = np.isin(found, np.array(wanted.get(lang, []), dtype=np.int64))
                for code, count in zip(found[often].tolist(), n[often].tolist()):
                    sums[lang, "word", code] += count
        columns = list(zip(*((*key, n) for key, n in sums.items()))) or [[]] * 4
        types = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, types)], names=["lang", "kind", "code", "n"]
        )

    labelled = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )

    def summed(wanted: dict[str, list] | None) -> DataFrame:
        sums = labelled.mapInArrow(lambda batches: run(batches, wanted), "lang string, kind string, code bigint, n bigint")
        return sums.groupBy("lang", "kind", "code").agg(F.sum("n").alias("n"))

    sums = cut_lineage(summed(None))
    own = sums.where((F.col("kind") == "words") & (F.col("n") >= LANGUAGE_WORDS)).select("lang", F.col("n").alias("own"))
    references: dict[str, tuple] = {lang: (np.zeros(CLASSES), [n], {}) for lang, n in own.collect()}
    for lang, code, n in sums.where("kind = 'class'").join(own, "lang").select("lang", "code", "n").collect():
        references[lang][0][code] = n
    # In blocks that did not report a word, it makes up less than half of the common share.
    words = sums.where("kind IN ('word', 'seen')").groupBy("lang", "code").agg(
        F.sum(F.when(F.col("kind") == "word", F.col("n"))).alias("n"),
        F.sum(F.when(F.col("kind") == "seen", F.col("n"))).alias("seen"),
    )
    maybe = words.join(own, "lang").where(2 * F.col("n") >= (F.col("own") + F.col("seen")) * COMMON_SHARE)
    wanted: dict[str, list] = defaultdict(list)
    for lang, code in maybe.select("lang", "code").collect():
        wanted[lang].append(code)
    for lang, _, code, n in summed(dict(wanted)).collect() if wanted else []:
        if n >= references[lang][1][0] * COMMON_SHARE:
            references[lang][2][code] = n
    return dict(sorted(references.items()))


def js_distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to each reference distribution."""

    def surprise(p: np.ndarray) -> np.ndarray:
        return -p * np.log2(np.where(p > 0, p, 1))

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    own, total = surprise(p), p.sum(axis=1)
    gaps = []
    for q in references:
        # Where q is 0, half of p adds p / 2 more than half of p's own surprise.
        at = np.flatnonzero(q)
        near, q = p[:, at], q[at]
        both = surprise((near + q) / 2) - (own[:, at] + surprise(q)) / 2
        gaps.append(both.sum(axis=1) + (total - near.sum(axis=1)) / 2)
    return np.sqrt(np.clip(np.stack(gaps, axis=1), 0, 1))


def _repeat_words(codes: np.ndarray, bounds: np.ndarray, size: int = 3) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found twice or more in it."""
    if len(codes) < size:
        return np.zeros(len(bounds) - 1, dtype=np.int64)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(doc[: len(doc) - size + 1] == doc[size - 1 :])
    label = mixed(SpanHashes(codes).grams(size)[at] + doc[at].astype(np.uint64))
    _, inverse, n = np.unique(label, return_inverse=True, return_counts=True)
    covered = np.zeros(len(codes) + 1, dtype=np.int64)
    for k in range(size):
        covered[at[n[inverse] > 1] + k] = 1
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[bounds])


def apply_quality_rules(
    docs: DataFrame,
    references: dict[str, tuple],
    max_class_distance: float = 0.28,
    max_word_distance: float = 0.4,
    max_shape_distance: float = 0.15,
    min_chars: int = 200,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Measures and verdict for each row.

    Columns: doc_id; n_words, word_chars (characters in words), n_symbols
    (``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in repeated 3-word windows); base_failed (under 50
    words, or over half of them repeated); language, class_distance and
    word_distance (the nearest reference and the distances to it); kept. A
    distance is judged from ``min_chars`` characters or ``min_words`` words on.
    A document whose language has no reference gets NULL distances and only has
    to pass the simple counts. One without a label is judged by the nearest
    reference, unless none fits and it is shaped like real text, which makes
    its language an unknown one. NULL and empty texts have no words and fail; repeated rows are
    judged each. Other columns are ignored.
    """
    names = list(references)
    classes = np.array([references[k][0] / references[k][0].sum() for k in names]).reshape(-1, CLASSES)
    shapes = _by_shape(classes)
    known = np.array(sorted({code for k in names for code in references[k][2]}), dtype=np.int64)
    words = np.zeros((len(names), len(known) + 1))
    for row, k in zip(words, names):
        for code, n in references[k][2].items():
            row[np.searchsorted(known, code)] = n / references[k][1][0]
        row[-1] = 1 - row.sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in utf8_blocks(batches):
            texts = len(offsets) - 1
            starts, ends, bounds = word_spans(data, offsets)
            n_words = np.diff(bounds)

            def per_text(hit: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(hit)])[offsets])

            raw, at = data.tobytes(), offsets.tolist()
            dup_lines = np.zeros(texts, dtype=np.int64)
            for i, (a, b) in enumerate(zip(at, at[1:])):
                lines = [x for x in raw[a:b].split(b"\n") if x.strip()]
                dup_lines[i] = len(lines) - len(set(lines))
            repeats = _repeat_words(word_codes(data, starts, ends), bounds)
            failed = (n_words < 50) | (2 * repeats > n_words)
            kept = ~failed
            measures = [n_words, per_text(~IS_SPACE[data] & ~CONTINUATION[data]), per_text(SYMBOL[data]), dup_lines, repeats]
            found = [pa.nulls(texts, t) for t in (pa.string(), pa.float64(), pa.float64())]
            if names:
                counts = _class_counts(data, offsets)
                codes = word_codes(LOWER[data], starts, ends).view(np.int64)
                slot = np.searchsorted(known, codes)
                if len(known):
                    slot[known[np.minimum(slot, len(known) - 1)] != codes] = len(known)
                width = len(known) + 1
                step = max(1, CELLS // (width + len(names)))
                parts = []
                for i in range(0, texts, step):
                    j = min(i + step, texts)
                    doc = np.repeat(np.arange(j - i), n_words[i:j])
                    cells = np.bincount(doc * width + slot[bounds[i] : bounds[j]], minlength=(j - i) * width)
                    by_class, by_word = js_distances(counts[i:j], classes), js_distances(cells.reshape(-1, width), words)
                    nearest = (by_class + by_word).argmin(axis=1)
                    parts.append((nearest, *(d[np.arange(j - i), nearest] for d in (by_class, by_word))))
                nearest, by_class, by_word = map(np.concatenate, zip(*parts))
                labels = rows.column(2)
                other = pc.invert(pc.or_(pc.is_null(labels), pc.is_in(labels, pa.array(names, pa.string()))))
                other = other.to_numpy(zero_copy_only=False)
                fits = (by_class <= max_class_distance) | (counts.sum(axis=1) < min_chars)
                fits &= (by_word <= max_word_distance) | (n_words < min_words)
                unlabelled = labels.is_null().to_numpy(zero_copy_only=False)
                shaped = js_distances(_by_shape(counts), shapes).min(axis=1) <= max_shape_distance
                other = np.where(unlabelled, shaped & ~fits, other)
                kept &= other | fits
                found = [
                    pa.array(np.array(names, dtype=object)[nearest], pa.string(), mask=other),
                    pa.array(by_class, mask=other),
                    pa.array(by_word, mask=other),
                ]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *map(pa.array, measures), pa.array(failed), *found, pa.array(kept)],
                names=OUTPUT,
            )

    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    )
    kinds = ["bigint"] * 5 + ["boolean", "string", "double", "double", "boolean"]
    schema = ", ".join(f"{n} {k}" for n, k in zip(OUTPUT, [field_type(texts, "doc_id"), *kinds]))
    return texts.mapInArrow(run, schema)


OUTPUT = [
    "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "base_failed", "language", "class_distance", "word_distance", "kept",
]
