"""Write token ids to compact files and read them back.

Ids are replaced by their frequency rank in the corpus, so frequent ones are
small numbers. A rank takes one to four bytes; its length, less one, goes to a
separate stream of control bytes, two bits for each id. A control byte so says
where four ids lie, which one table lookup tells for all of them at once.

The files are Parquet tables of blocks: some documents' ids and lengths with
the two byte streams. Spark writes them, so any store works, and a task that
is repeated replaces its own output only. Blocks are ordered by ``part`` and
``start``, and documents by id across them. A second table holds the id of
each rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.text import field_type, text_blocks, texts_of
from starlens.llm.tokens import word_encoder
from starlens.session import work_path

#: For each control byte, the lengths of its four numbers.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of some numbers below 2^32."""
    # Few vocabularies need more than two bytes.
    ranks = ranks.astype("<u2" if ranks.max(initial=0) <= 0xFFFF else "<u4")
    more = (ranks > 0xFF).astype(np.uint8)
    for limit in (0xFFFF, 0xFFFFFF)[: ranks.itemsize - 2]:
        more += ranks > limit
    four = np.append(more, np.zeros(-len(more) % 4, np.uint8)).reshape(-1, 4).T
    control = four[0] | four[1] << 2 | four[2] << 4 | four[3] << 6
    used = np.arange(ranks.itemsize, dtype=np.uint8) <= more[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, ranks.itemsize)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n numbers that ``encode_ranks`` encoded."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    raw = np.append(np.frombuffer(data, np.uint8), np.zeros(3, np.uint8))
    out = raw[starts].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        longer = lengths > k
        out[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    special_as_text: bool = False,
) -> None:
    """Encode every text, followed by ``end_id``, and write the ids below ``path`` in ascending order of document id.

    ``tokenizer`` is the content of a tokenizer file (``tokens.tokenizer_file``).
    The name of a special token in a text is that token, unless ``special_as_text``.
    NULL and empty texts have just the end id. NULL ids come first; repeated
    rows are written each. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = texts_of(docs, id_col, text_col)
    kind = field_type(texts, "doc_id")
    content = spark.sparkContext.broadcast(tokenizer)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(content.value, special_as_text)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = batch.column(1).to_pylist()
            for i, j in text_blocks(rows, 1 << 22):
                ids = [x + end for x in encoder.encode(rows[i:j])]
                lengths = [len(x) // encoder.dtype.itemsize for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([start], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, j - i], pa.int32()), batch.column(0).slice(i, j - i)),
                        pa.array([lengths], pa.list_(pa.int64())),
                        pa.array([b"".join(ids)], pa.binary()),
                    ],
                    names=["part", "start", "doc_ids", "lengths", "ids"],
                )
                start += sum(lengths)

    columns = f"part int, start bigint, doc_ids array<{kind}>, lengths array<bigint>"
    encoder = word_encoder(tokenizer, special_as_text)
    size, dtype = encoder.size, encoder.dtype
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    raw_path = work_path(spark, "token-ids")
    ordered.mapInArrow(tokenise, f"{columns}, ids binary").write.option("compression", "zstd").parquet(raw_path)
    raw = spark.read.parquet(raw_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), dtype), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["id", "n"])

    # At most one row per id of the vocabulary.
    counts = raw.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(size, dtype=np.int64)
    often[counts.column("id").to_numpy()] = counts.column("n").to_numpy()
    by_rank = np.argsort(-often, kind="stable")
    rank_of = np.empty(size, dtype=np.uint32)
    rank_of[by_rank] = np.arange(size)
    spark.createDataFrame(pa.table({"ids": [by_rank.tolist()]})).write.parquet(f"{path}/ranks")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [encode_ranks(rank_of[np.frombuffer(x.as_buffer(), dtype)]) for x in batch.column(4)]
            streams = [pa.array(list(x), pa.binary()) for x in zip(*coded)] or [pa.array([], pa.binary())] * 2
            yield pa.RecordBatch.from_arrays(
                batch.columns[:4] + streams, names=["part", "start", "doc_ids", "lengths", "control", "data"]
            )

    raw.mapInArrow(encode, f"{columns}, control binary, data binary").write.option("compression", "zstd").parquet(
        f"{path}/blocks"
    )
    # The plain ids were made above and nothing else reads them.
    folder = spark._jvm.org.apache.hadoop.fs.Path(raw_path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of each document written below ``path``.

    ``start`` is the number of ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    by_rank = np.array(spark.read.parquet(f"{path}/ranks").first()["ids"], dtype="<u4")
    own = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
    # One row for each part that was written.
    totals = blocks.groupBy("part").agg(F.max(F.col("start") + own).alias("n")).orderBy("part").collect()
    before = dict(zip((r["part"] for r in totals), np.cumsum([0, *(r["n"] for r in totals)]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, docs, lengths, control, data in zip(*batch.columns):
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = by_rank[decode_ranks(control.as_py(), data.as_py(), int(ends[-1]))]
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.values,
                        pa.array(before[part.as_py()] + start.as_py() + ends - sizes),
                        pa.array([ids[i:j].tobytes() for i, j in zip((ends - sizes).tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    ordered = blocks.select("part", "start", "doc_ids", "lengths", "control", "data")
    return ordered.mapInArrow(decode, f"doc_id {kind}, start bigint, ids binary")
