"""Pack documents into fixed-length training sequences, similar documents together.

Each document's words, hashed, form a vector that is projected to a few
dimensions. A Hilbert curve through that space gives every document a key, and
documents with near keys are similar. Spark sorts documents by key into
ranges, and each task lays its range end to end and cuts it into sequences.
What is left at the end of a range is cut at powers of two, which need no
padding, so no sequence has any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import field_type, mixed, texts_of, utf8_blocks, word_codes, word_spans
from starlens.llm.tokens import word_encoder

DIMENSIONS = 3
BITS = 10


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of integers below 2^bits) along the Hilbert curve, by Skilling's transform."""
    x = cells.astype(np.int64).T.copy()
    high = 1 << (bits - 1)
    q = high
    while q > 1:
        for row in x:
            flip = (row & q) > 0
            swap = np.where(flip, 0, (x[0] ^ row) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            row ^= swap
        q >>= 1
    for before, row in zip(x, x[1:]):
        row ^= before
    turn = np.zeros_like(x[0])
    q = high
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def curve_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The Hilbert key of each text in a block. Texts without words lie in the middle cell."""
    starts, ends, bounds = word_spans(data, offsets)
    codes = word_codes(data, starts, ends)
    sums = np.empty((len(offsets) - 1, DIMENSIONS))
    for k in range(DIMENSIONS):
        sign = (mixed(codes + np.uint64(k)) & np.uint64(1)).astype(np.int64) * 2 - 1
        sums[:, k] = np.diff(np.append(0, np.cumsum(sign))[bounds])
    unit = sums / np.maximum(np.sqrt((sums**2).sum(axis=1, keepdims=True)), 1e-9)
    return hilbert_keys(np.minimum((unit + 1) / 2 * (1 << BITS), (1 << BITS) - 1), BITS)


def _pieces(held: list[list], sizes: list[int]) -> Iterator[tuple]:
    """Cut held (doc, tokens, start, ids) rows into sequences of the given sizes; what is over stays held."""
    rows = iter(list(held))
    held.clear()
    current = None
    for sequence, size in enumerate(sizes):
        offset = 0
        while offset < size:
            if current is None:
                current = next(rows)
            doc, tokens, start, ids = current
            taken = ids[: size - offset]
            yield doc, tokens, start, taken, sequence, offset
            offset += len(taken)
            current = [doc, tokens, start + len(taken), ids[len(taken) :]] if len(taken) < len(ids) else None
    held.extend([current] if current else [])
    held.extend(rows)


def pack(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    special_as_text: bool = False,
) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens, or of a smaller power of two.

    Returns (doc_id, doc_tokens, start, ids, sequence_id, offset): the
    document's tokens in all, its tokens before this piece, the piece's ids as
    little-endian unsigned 32-bit integers, and where it stands in its
    sequence. ``tokenizer`` is the content of a tokenizer file
    (``tokens.tokenizer_file``). The name of a special token in a text is that
    token, unless ``special_as_text``. Every document ends with ``end_id``, so NULL
    and empty texts have one token. ``length`` must be a power of two. Repeated
    rows are packed each; other columns are ignored.
    """
    if length & (length - 1):
        raise ValueError("the sequence length must be a power of two")
    texts = texts_of(docs, id_col, text_col)
    kind = field_type(texts, "doc_id")
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in utf8_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(curve_keys(data, offsets))], names=["doc_id", "text", "key"]
            )

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(content.value, special_as_text)
        first = TaskContext.get().partitionId() << 40
        held: list[list] = []

        def batch_of(sizes: list[int]) -> pa.RecordBatch:
            columns = list(zip(*_pieces(held, sizes))) or [()] * 6
            doc, tokens, start, ids, sequence, offset = columns
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([d.as_py() for d in doc], doc_type),
                    pa.array(tokens, pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    pa.array([first + s for s in sequence], pa.int64()),
                    pa.array(offset, pa.int64()),
                ],
                names=["doc_id", "doc_tokens", "start", "ids", "sequence_id", "offset"],
            )

        doc_type = None
        for rows, _, _ in utf8_blocks(batches, size=1 << 22):
            doc_type = rows.column(0).type
            for doc, raw in zip(rows.column(0), encoder.encode(rows.column(1))):
                ids = np.append(np.frombuffer(raw, encoder.dtype), encoder.dtype.type(end_id))
                held.append([doc, len(ids), 0, ids])
            full = sum(len(x[3]) for x in held) // length
            yield batch_of([length] * full)
            first += full
        rest = sum(len(x[3]) for x in held)
        if rest:
            yield batch_of([1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1])

    return (
        texts.mapInArrow(place, f"doc_id {kind}, text string, key bigint")
        .repartitionByRange("key", "doc_id", F.xxhash64("text"))
        .sortWithinPartitions("key", "doc_id", F.xxhash64("text"))
        .select("doc_id", "text")
        .mapInArrow(
            lay_out, f"doc_id {kind}, doc_tokens bigint, start bigint, ids binary, sequence_id bigint, offset bigint"
        )
    )
