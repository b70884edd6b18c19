"""Identify the language of texts with naive Bayes over hashed character n-grams.

Training counts n-grams per language in a bounded sample of labelled texts.
The model is a matrix of log probabilities with one row per hash bucket and
one column per language. It goes to every task, which adds up the rows of each
text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import field_type, text_blocks, texts_of

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
SIZES = (1, 2, 3)
#: The matrix has a row of 4 bytes per language in each bucket, so it stays below 256 MB.
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    priors: np.ndarray
    #: (buckets + 1, languages); the last row is zero, for n-grams that do not count.
    weights: np.ndarray


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_buckets(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, one row per size; where each text starts; how many letters it has.

    Texts are lower-cased and framed by spaces; what is no letter counts as a
    space, and n-grams that start with two spaces or leave the text go to the
    extra bucket.
    """
    lowered = [f" {t.lower()} " for t in texts]
    starts = np.cumsum([0, *map(len, lowered)])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = letters[codes]
    codes = np.where(is_letter, codes, np.uint32(32))
    ends = np.repeat(starts[1:], np.diff(starts))
    out = np.full((len(SIZES), len(codes)), BUCKETS, dtype=np.int32)
    blank = np.append(~is_letter[:-1] & ~is_letter[1:], True)
    h = np.zeros(len(codes), dtype=np.uint32)
    for row, size in zip(out, SIZES):
        n = len(codes) - size + 1
        h = (h[:n] ^ codes[size - 1 :]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        inside = ~blank[:n] & (np.arange(n) + size <= ends[:n])
        row[:n][inside] = (h[inside] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)
    return out, starts[:-1], np.add.reduceat(is_letter, starts[:-1], dtype=np.int64)


def fit(docs: DataFrame, max_docs: int = 20_000, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from about ``max_docs`` whole texts at most, drawn evenly from those with a language.

    Rows without a language are left out. Rows are drawn by a hash of their
    text, so the same table gives the same model.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    share = min(1.0, max_docs / max(1, docs.where(F.col(lang_col).isNotNull()).count()))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for lang in set(langs):
                own = [t for t, x in zip(texts, langs) if x == lang]
                total = sums.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                total[BUCKETS] += len(own)
                for i, j in text_blocks(own):
                    buckets = gram_buckets(own[i:j], letters)[0].ravel()
                    total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], names=["lang", "bucket", "n"]
            )

    counts = drawn.mapInArrow(run, "lang string, bucket bigint, n bigint")
    counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.toArrow()
    languages = sorted(set(rows.column("lang").unique().to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; the model is made for {MAX_LANGUAGES} at most")
    table = np.zeros((BUCKETS + 1, len(languages)))
    number = {lang: i for i, lang in enumerate(languages)}
    column = np.array([number[lang] for lang in rows.column("lang").to_pylist()], dtype=int)
    table[rows.column("bucket").to_numpy(), column] = rows.column("n").to_numpy()
    texts = table[BUCKETS].copy()
    table[:BUCKETS] += 0.5
    weights = np.log(table / np.maximum(table[:BUCKETS].sum(axis=0), 1))
    weights[BUCKETS] = 0
    return LanguageModel(languages, np.log(np.maximum(texts, 1) / max(texts.sum(), 1)), weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, language, score) for each row, the score being the language's posterior probability.

    NULL texts, texts without a letter, and all texts under a model without
    languages get ``und`` and score 0. Repeated rows are judged each; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, model = _letters(), shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names: list[str] = []
            scores: list[float] = []
            for i, j in text_blocks(texts):
                buckets, starts, n_letters = gram_buckets(texts[i:j], letters)
                logs = np.tile(model.priors, (j - i, 1))
                for row in buckets if model.languages else ():
                    logs += np.add.reduceat(model.weights[row], starts, axis=0, dtype=np.float64)
                known = (n_letters > 0) & bool(model.languages)
                best = logs.argmax(axis=1) if model.languages else np.zeros(j - i, dtype=int)
                top = 1 / np.exp(logs - logs.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1) if model.languages else known
                names += [model.languages[b] if k else "und" for b, k in zip(best.tolist(), known.tolist())]
                scores += np.where(known, top, 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "language", "score"],
            )

    texts = texts_of(docs, id_col, text_col)
    return texts.mapInArrow(run, f"doc_id {field_type(texts, 'doc_id')}, language string, score double")
