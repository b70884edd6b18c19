"""Helpers shared by the document operators: rows, UTF-8 blocks, words and hashes.

Documents are identified by their id together with a hash of their text, so
NULL ids and repeated rows are well defined: rows that agree in both are the
same document and get the same result. NULL text counts as empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space that separates words and frames lines: U+0020 and U+0009 to U+000D.
SPACES = "\t\n\x0b\x0c\r "
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES.encode())] = True
#: Lower-cases A-Z in bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {}
#: A random 64-bit code for each byte value.
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text) of a document table; NULL text becomes empty, other columns are left out."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``texts_of`` with ``text_hash``, the second half of a document's identity."""
    return texts_of(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))


def join_documents(texts: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join results, one row per document identity, to ``keyed_texts``; NULL ids match NULL ids."""
    results = results.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return texts.join(results, same, how).drop("_doc_id", "_text_hash")


def field_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def utf8_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 21
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into row ranges of about ``size`` text bytes.

    Yields the rows, their texts' bytes end to end, and the offset of each
    text in them. A single longer text makes a block of its own.
    """
    for batch in batches:
        strings = batch.column(batch.schema.get_field_index(column))
        if not len(strings):
            continue
        _, at, data = strings.buffers()
        at = np.frombuffer(at, dtype=np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(strings):
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
            yield batch.slice(row, end - row), data[at[row] : at[end]], at[row : end + 1] - at[row]
            row = end


def text_blocks(texts: list[str], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` characters."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and how many words lie before each text."""
    return spans_inside(~IS_SPACE[data], offsets)


def spans_inside(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_spans`` for words that are the longest runs of bytes marked as members."""
    inside = np.zeros(len(member) + 2, dtype=bool)
    inside[1:-1] = member
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A word ends with its text even when the next text starts without white space.
    joints = offsets[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]
    begins[joints] = True
    ends[joints] = True
    starts = np.flatnonzero(begins[: len(member)])
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def _scale(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, 1 << 21), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHashes:
    """64-bit hashes of any span of a sequence of codes, from one running sum."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _scale(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._sums[1:])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` codes from each position on."""
        sums = self._sums
        return mixed((sums[size:] - sums[:-size]) * self._down[: len(sums) - size])


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for each word."""
    return SpanHashes(BYTE_CODES[data]).at(starts, ends)
