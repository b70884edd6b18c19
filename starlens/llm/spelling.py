"""Group spelling variants: words one edit apart, each led to the commonest form it may stand for.

Two words are one edit apart when the start and the end they have in common
are together as long as the longer word, less one character. One of the two is
then at least half of that, so such words share their first or their last half
and only words with the same half are compared. They are laid out as matrices
of code points, and blocks of words are compared with each other column by
column. A half that very many words share makes several blocks, and each pair
of blocks is a task of its own.

Of all words near a word only their number and the commonest one leave a block,
so the result stays as small as the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import texts_of, utf8_blocks
from starlens.llm.vocabulary import distinct_words, lowered_words
from starlens.session import cut_lineage

#: Words of a block.
BLOCK = 4096
#: Words up to which small tiles are compared together.
SMALL = 256
#: Cells of a comparison that are held at once.
CELLS = 1 << 20
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: In UTF-8, the first byte of U+00C0 to U+00FF.
LATIN = 0xC3


def _letters(data: np.ndarray) -> np.ndarray:
    """The bytes of A-Z, a-z and U+00C0 to U+00FF."""
    member = IS_LETTER[data]
    latin = data == LATIN
    member |= latin
    member[1:] |= latin[:-1]
    return member


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """(word, n): runs of Latin letters, A-Z lower-cased, with their occurrences in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in utf8_blocks(batches):
            starts, ends, codes, _ = lowered_words(data, offsets, _letters)
            long = ends - starts >= min_length
            _, n, words = distinct_words(data, starts[long], ends[long], codes[long])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n)], names=["word", "n"])

    texts = texts_of(docs, text_col, text_col).select("text")
    counts = texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def near_words(cells: np.ndarray, sizes: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Whether each row word and each column word are one edit apart.

    ``cells`` has a column of code points for each word, filled up with zeros
    to the length of the longest. Only pairs with a word of that length are
    compared.
    """
    width = len(cells)
    ends = cells[::-1].copy()
    short = sizes < width
    ends[:-1, short], ends[-1, short] = ends[1:, short], 0
    common = np.zeros((len(rows), len(columns)), dtype=np.min_scalar_type(2 * width))
    equal = np.empty(common.shape, dtype=bool)
    for words in (cells, ends):
        left, right = words[:, rows], words[:, columns]
        same = np.ones(common.shape, dtype=bool)
        for k in range(width):
            same &= np.equal(left[k][:, None], right[k][None, :], out=equal)
            common += same.view(np.uint8)
    # Equal words have all characters in common twice.
    near = (common >= width - 1) & (common < 2 * width)
    return near & ~(short[rows][:, None] & short[columns])


def _compared(rows: list[tuple], width: int, side: int, within: bool) -> Iterator[tuple]:
    """(word, near words, the commonest of them, its count), ``within`` tiles of one block or between two blocks.

    ``rows`` is (tile number, word, n, block).
    """
    # The commonest word comes first, so the first near one is the commonest.
    tile, words, n, part = zip(*sorted(rows, key=lambda r: (-r[2], r[1])))
    tile, part, sizes = np.array(tile), np.array(part), np.array([len(w) for w in words])
    cells = np.array([w.encode("latin-1") for w in words], dtype=f"S{width}").view(np.uint8).reshape(-1, width).T.copy()
    _, half = np.unique(cells[: width // 2], axis=1, return_inverse=True) if side else (None, tile)
    for own in (0,) if within else np.unique(part):
        mine = np.arange(len(words)) if within else np.flatnonzero(part == own)
        others = mine if within else np.flatnonzero(part != own)
        for some in np.array_split(mine, 1 + len(mine) * len(others) // CELLS):
            near = near_words(cells, sizes, some, others)
            if within:
                near &= tile[some][:, None] == tile[others]
            if side:
                # Pairs that also share their first half are found there.
                near &= half[some][:, None] != half[others]
            count = near.sum(axis=1)
            hit = np.flatnonzero(count)
            if len(hit):
                best = others[near[hit].argmax(axis=1)].tolist()
                yield from ((words[i], c, words[j], n[j]) for i, c, j in zip(some[hit].tolist(), count[hit].tolist(), best))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each tile; rows come sorted by tile. Small tiles are laid side by side."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    held: list[tuple] = []
    kind: tuple = ()

    def found() -> pa.RecordBatch:
        columns = list(zip(*_compared(held, *kind))) or [()] * 4
        types = (pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, types)], names=["word", "n_near", "form", "form_n"]
        )

    for number, ((width, side, _, a, b), tile) in enumerate(groupby(rows, itemgetter(0, 1, 2, 3, 4))):
        own = [(number, *row[5:]) for row in tile]
        if held and (kind != (width, side, a == b) or a != b or len(held) + len(own) > SMALL):
            yield found()
            held = []
        kind = width, side, a == b
        if len(own) > 1:
            held += own
    if held:
        yield found()


def near_forms(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, n_near, form, form_n): near words of each word that has any, and the commonest of them."""
    size = F.length("word")
    keys = [
        F.struct((size + longer).alias("width"), F.lit(side).alias("side"), cut("word", ((size + longer) / 2).cast("int")).alias("half"))
        for longer in (0, 1)
        for side, cut in enumerate((F.left, F.right))
    ]
    keyed = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("key.*", "word", "n")
    key = ["width", "side", "half"]
    large = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > block)
    parts = F.coalesce(F.ceil(F.col("size") / block), F.lit(1)).cast("int")
    tiled = (
        keyed.join(large, key, "left")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*key, F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "word", "n", "part")
    )
    tile = [*key, "a", "b"]
    found = (
        tiled.repartition(*tile)
        .sortWithinPartitions(*tile)
        .mapInArrow(_tiles, "word string, n_near bigint, form string, form_n bigint")
    )
    first = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.col("first.form").alias("form"), (-F.col("first.n")).alias("form_n")
    )


def spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2, text_col: str = "text"
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the documents.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased, of at least ``min_length`` characters and ``min_count``
    occurrences (n). ``n_near`` counts the words one inserted, deleted or
    replaced character away. The commonest of them, or the smallest of equally
    common ones, is the word's ``form`` if it is at least ``times`` as common as
    the word, else that is NULL. ``root`` is where following forms ends: the
    word itself without one. NULL and empty texts have no words; repeated rows
    count each. Other columns are ignored.
    """
    if times < 2:
        raise ValueError("forms must be at least twice as common, so that following them ends")
    words = cut_lineage(count_words(docs, min_length, min_count, text_col))
    common = F.col("form_n") >= times * F.col("n")
    formed = cut_lineage(
        words.join(near_forms(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(common, F.col("form")).alias("form"),
            F.when(common, F.col("form_n")).alias("form_n"),
        )
    )
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each round doubles the steps that a root stands for, and a form at least doubles the count.
    moved = True
    while moved:
        further = roots.toDF("root", "further")
        roots = cut_lineage(
            roots.select("word", "root")
            .join(further, "root", "left")
            .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        )
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
