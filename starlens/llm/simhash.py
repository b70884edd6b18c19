"""Near-duplicate documents by SimHash, with candidates from shared fingerprint blocks.

A fingerprint has a bit for each of 64 hash bits, set if more than half of
the document's shingle hashes have it set. Documents whose fingerprints differ
in few bits are linked, and linked documents form components.

Fingerprints are cut into ``max_bits + BLOCKS_LEFT`` blocks. Two that differ
in at most ``max_bits`` bits agree in at least ``BLOCKS_LEFT`` whole blocks,
so joining on every choice of that many blocks loses no pair, and a key is
long enough to hold few unrelated fingerprints at any corpus size. Within a
key, distances are verified, and only links that span its clusters leave the
task: at most one for each fingerprint, never all pairs. Copies share a
fingerprint, which is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import field_type, texts_of, utf8_blocks
from starlens.operators.graph import connected_components
from starlens.session import cut_lineage

#: Blocks that close fingerprints have in common; with 3 differing bits a key has 31 bits or more.
BLOCKS_LEFT = 3


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of each run of ``size`` words, in lower case (A-Z) and joined by one space.

    A shorter text counts as one shingle, one without words has none.
    """
    words = text.lower().split()
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, 42)] if words else []
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends)]
    return [xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts, ends[size - 1 :])]


def fingerprints_of(hashes: list[list[int]]) -> np.ndarray:
    """One fingerprint for each list; an empty list gives zero."""
    counts = np.array([len(h) for h in hashes])
    out = np.zeros(len(hashes), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        flat = np.fromiter((x for h in hashes for x in h), dtype=">u8", count=counts.sum())
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(counts) - counts)[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > counts[full, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for each row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in utf8_blocks(batches):
            raw, at = data.tobytes(), offsets.tolist()
            prints = fingerprints_of([shingle_hashes(raw[i:j], shingle) for i, j in zip(at, at[1:])])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    texts = texts_of(docs, id_col, text_col)
    return texts.mapInArrow(run, f"doc_id {field_type(texts, 'doc_id')}, fingerprint bigint")


def _block_masks(max_bits: int) -> list[int]:
    """A mask for each choice of blocks that two close fingerprints may have in common."""
    count = max_bits + BLOCKS_LEFT
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << j) - (1 << i) for i, j in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, BLOCKS_LEFT)]


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join fingerprints into the same clusters as all close pairs would."""
    rest = prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= max_bits
            found = rest[near]
            rest = rest[~near]
            reached.extend(found)
            yield from ((int(root), int(x)) for x in found)


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links between the distinct fingerprints of ``prints`` that cluster them at ``max_bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), dtype=np.int64)
        for last, batch in _with_last(batches):
            rows = np.hstack([held, np.vstack([c.to_numpy() for c in batch.columns])])
            cut = rows.shape[1] if last else int(np.searchsorted(rows[0], rows[0, -1]))
            held, (keys, found) = rows[:, cut:], rows[:, :cut]
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
            ends = np.append(starts[1:], len(keys))
            several = ends - starts > 1
            links = [
                link
                for i, j in zip(starts[several].tolist(), ends[several].tolist())
                for link in spanning_links(found[i:j].view(np.uint64), max_bits)
            ]
            yield pa.RecordBatch.from_arrays(
                list(pa.array(c.view(np.int64)) for c in np.array(links, dtype=np.uint64).reshape(-1, 2).T.copy()),
                names=["src", "dst"],
            )

    masks = _block_masks(max_bits)
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks)]
    return (
        prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(run, "src bigint, dst bigint")
    )


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Each batch that has rows, and whether it is the last."""
    before = None
    for batch in batches:
        if batch.num_rows:
            if before is not None:
                yield False, before
            before = batch
    if before is not None:
        yield True, before


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    of 64 bits; ``component_id`` is the smallest id that can be reached through
    links, the document's own included. Texts without words, NULL ones among
    them, have fingerprint zero and are linked like any other. NULL ids are
    kept, but never name a component unless it has no other id; repeated rows
    are copies. Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    found = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    members = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    names = cut_lineage(members.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
