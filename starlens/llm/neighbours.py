"""Score the quality of texts by the labels of their nearest neighbours.

A text's features are its hashed byte trigrams, damped and weighted by how few
labelled texts have them. The main directions in which these features vary
together span a latent space of few dimensions, where texts of a kind lie
close even without shared trigrams. One more direction holds the share of words
that repeat a word just before them, which single trigrams do not show.
Labelled texts are kept as unit vectors in this space and sent to every task. A text is compared with all of them, in blocks of
matrix products, and its nearest ones vote, each by its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import BYTE_CODES, IS_SPACE, SpanHashes, field_type, texts_of, utf8_blocks
from starlens.llm.vocabulary import lowered_words

GRAM = 3
BUCKET_BITS = 12
DIMENSIONS = 48
#: A word repeats if it is one of so many words before it.
BEFORE = 3
#: How far apart a text of repeated words lies from others.
REPEAT_WEIGHT = 2
#: Texts that are compared at once.
ROWS = 512
#: Bytes that are hashed at once.
PART = 1 << 21


@dataclass(frozen=True)
class Neighbours:
    """What maps features to the latent space, and the labelled texts in it."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each bucket's trigrams occur in each text of a block."""
    counts = np.zeros((len(offsets) - 1) << BUCKET_BITS, dtype=np.float32)
    for a in range(0, len(data) - GRAM + 1, PART):
        grams = SpanHashes(BYTE_CODES[data[a : a + PART + GRAM - 1]]).grams(GRAM)
        at = np.arange(a, a + len(grams))
        doc = np.searchsorted(offsets, at, side="right") - 1
        own = at + GRAM <= offsets[doc + 1]
        slot = (doc[own] << BUCKET_BITS) + (grams[own] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        found, n = np.unique(slot, return_counts=True)
        counts[found] += n
    return counts.reshape(-1, 1 << BUCKET_BITS)


def repeated_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of each text's words that repeat one of the ``BEFORE`` words before them."""
    *_, codes, bounds = lowered_words(data, offsets, lambda x: ~IS_SPACE[x])
    n_words = np.diff(bounds)
    doc = np.repeat(np.arange(len(n_words)), n_words)
    again = np.zeros(len(codes), dtype=bool)
    for k in range(1, BEFORE + 1):
        again[k:] |= (codes[k:] == codes[:-k]) & (doc[k:] == doc[:-k])
    return np.bincount(doc[again], minlength=len(n_words)) / np.maximum(n_words, 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, their damped trigram counts and shares of repeated words, at most ``ROWS`` texts at once."""
    for batch in batches:
        for i in range(0, len(batch), ROWS):
            for rows, data, offsets in utf8_blocks([batch.slice(i, ROWS)]):
                yield rows, np.log1p(gram_counts(data, offsets)), repeated_words(data, offsets)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)


def latent_vectors(features: np.ndarray, repeats: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The place of each text as a unit vector; texts without a trigram get zeros."""
    vectors = _unit(features @ basis)
    repeats = REPEAT_WEIGHT * repeats * vectors.any(axis=1)
    return _unit(np.column_stack([vectors, repeats]).astype(np.float32))


def latent_basis(features: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """(buckets, dimensions): weights of the buckets times the main directions of the weighted features."""
    weights = np.log((1 + len(features)) / (1 + (features > 0).sum(axis=0, dtype=np.float32)))
    weighted = _unit(features * weights)
    # Randomised range finder: a few rounds of products leave the largest directions.
    near = weighted.T @ np.random.default_rng(5).standard_normal((len(features), dimensions + 8), dtype=np.float32)
    for _ in range(4):
        near = weighted.T @ (weighted @ np.linalg.qr(near)[0])
    span = np.linalg.qr(near)[0]
    directions = np.linalg.svd(weighted @ span, full_matrices=False)[2][:dimensions]
    return (weights[:, None] * (span @ directions.T)).astype(np.float32)


def fit(
    docs: DataFrame, label_col: str, max_docs: int = 10_000, max_basis_docs: int = 2_000, text_col: str = "text"
) -> Neighbours:
    """Learn from about ``max_docs`` whole texts at most, labelled 0 or 1; the latent space from ``max_basis_docs`` of them.

    Rows without a label or text are left out. Rows are drawn evenly, by a hash
    of their text, so the same table gives the same model.
    """
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")
    )
    total = max(1, labelled.count())

    def drawn(at_most: int) -> DataFrame:
        return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1.0, at_most / total) * (1 << 30)))

    def described(at_most: int, basis: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, x, repeats in _features(batches):
                x = x.astype(np.float16) if basis is None else latent_vectors(x, repeats, basis)
                raw = pa.array([v.tobytes() for v in x], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), raw], names=["label", "vector"])

        found = drawn(at_most).mapInArrow(run, "label int, vector binary").orderBy("vector", "label").toArrow()
        width, kind = (1 << BUCKET_BITS, np.float16) if basis is None else (basis.shape[1] + 1, np.float32)
        vectors = np.frombuffer(b"".join(found.column("vector").to_pylist()), kind).reshape(-1, width)
        return vectors.astype(np.float32), found.column("label").to_numpy()

    sample, _ = described(max_basis_docs, None)
    if not len(sample):
        return Neighbours(np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.int32))
    basis = latent_basis(sample)
    return Neighbours(basis, *described(max_docs, basis))


def vote(vectors: np.ndarray, model: Neighbours, nearest: int) -> np.ndarray:
    """The share of label 1 among each vector's nearest neighbours, weighted by cosine similarity."""
    cosines = vectors @ model.vectors.T
    k = min(nearest, cosines.shape[1])
    at = np.argpartition(cosines, cosines.shape[1] - k, axis=1)[:, -k:]
    weights = np.maximum(np.take_along_axis(cosines, at, axis=1), 0).astype(np.float64)
    total = weights.sum(axis=1)
    return np.where(total > 0, (weights * model.labels[at]).sum(axis=1) / np.maximum(total, 1e-300), 0.0)


def score_quality(
    docs: DataFrame, model: Neighbours, nearest: int = 15, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, score) for each row: from 0 to 1, the higher, the likelier the text has label 1.

    Texts that resemble no labelled one score 0: NULL and empty texts, those
    under three bytes, and all texts when nothing was labelled. Repeated rows are
    scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, x, repeats in _features(batches):
            known = len(model.labels) > 0
            score = vote(latent_vectors(x, repeats, model.basis), model, nearest) if known else np.zeros(len(rows))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.clip(score, 0, 1))], names=["doc_id", "score"])

    texts = texts_of(docs, id_col, text_col)
    return texts.mapInArrow(run, f"doc_id {field_type(texts, 'doc_id')}, score double")
