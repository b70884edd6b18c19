"""Mine collocations: phrases whose words occur together more often than their parts would suggest.

A phrase of count a that is cut into parts of counts l and r scores
a / (l + r), and its weakest cut decides. No phrase that starts with a given
one can be commoner than it, so the counts of a phrase and of its first word
bound the score of everything that grows from it to the right, and those of
its last word bound what grows to the left.

Phrases grow from the best bounds on. After the words and pairs, each round
sets a lowest score for each language, extends only phrases whose bound reaches
it, and so learns every phrase that scores as much, exactly. When a language
has as many of them as wanted, none below can matter and the language is
settled. Otherwise the next round looks further down.

Each extension is one pass over the texts. Which phrases to extend is known to
the tasks from a table of bits with a fixed size: it may let a few more through,
which only costs counting them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.text import mixed, utf8_blocks
from starlens.llm.vocabulary import distinct_words, lowered_words
from starlens.session import cut_lineage

#: Bits that tell phrases to extend; they are sent to every task.
FILTER_BITS = 26
#: Scores are counted in millionths.
SCALE = 2_000_000
MAX_WORDS = 4
#: What a phrase may be in a filter: frequent, or worth extending at its end or at its start.
FREQUENT, RIGHT, LEFT = 1, 2, 3

IS_GAP = np.isin(np.arange(256), list(b" \t"))
IS_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))


def _in_words(data: np.ndarray) -> np.ndarray:
    return ~(IS_GAP | IS_BREAK)[data]


def phrase_keys(words: np.ndarray, kind: int) -> np.ndarray:
    """A hash of each row of word codes and of what is said about it."""
    h = np.full(len(words), kind, dtype=np.uint64)
    for k in range(words.shape[1]):
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + words[:, k])
    return h


def known_phrases(phrases: DataFrame) -> np.ndarray:
    """A table of ``2 ** FILTER_BITS`` bits, set for each (words, kind) row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, kinds = batch.column(0), batch.column(1).to_numpy()
            sizes = np.diff(words.offsets.to_numpy())
            slots = [np.zeros(0, np.uint64)]
            for size in np.unique(sizes).tolist():
                for kind in np.unique(kinds).tolist():
                    own = words.filter(pa.array((sizes == size) & (kinds == kind))).flatten().to_numpy()
                    slots.append(phrase_keys(own.view(np.uint64).reshape(-1, size), kind) >> np.uint64(64 - FILTER_BITS))
            slot = np.unique(np.concatenate(slots))
            cell, start = np.unique(slot >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (slot & np.uint64(63)), start) if len(slot) else slot
            yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(bits.view(np.int64))], names=["cell", "bits"])

    found = phrases.mapInArrow(run, "cell bigint, bits bigint").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << FILTER_BITS - 6, dtype=np.uint64)
    table[found.column("cell").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _has(table: np.ndarray, words: np.ndarray, kind: int) -> np.ndarray:
    slot = phrase_keys(words, kind) >> np.uint64(64 - FILTER_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _coded(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans and codes of the words of a block, those of different languages apart, and the piece each lies in."""
    starts, ends, codes, bounds = lowered_words(data, offsets, _in_words)
    langs = rows.column(0).dictionary_encode()
    names = np.array([xxhash.xxh3_64_intdigest(x or "") for x in langs.dictionary.to_pylist()], dtype=np.uint64)
    doc = np.repeat(np.arange(len(rows)), np.diff(bounds))
    codes = mixed(codes ^ names[langs.indices.to_numpy()[doc]]) if len(codes) else codes
    return starts, ends, codes, doc, np.searchsorted(np.flatnonzero(IS_BREAK[data]), starts) + doc


def count_words(texts: DataFrame, min_count: int) -> DataFrame:
    """(lang, word, code, n) of frequent words; the row with a NULL word has the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in utf8_blocks(batches):
            starts, ends, codes, doc, _ = _coded(rows, data, offsets)
            first, n, words = distinct_words(data, starts, ends, codes)
            docs, totals = np.unique(doc, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(np.append(doc[first], docs))),
                    pa.array(words + [None] * len(docs), pa.string()),
                    pa.array(np.append(codes[first].view(np.int64), np.zeros(len(docs), np.int64))),
                    pa.array(np.append(n, totals)),
                ],
                names=["lang", "word", "code", "n"],
            )

    counts = texts.mapInArrow(run, "lang string, word string, code bigint, n bigint")
    counts = counts.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))
    return cut_lineage(counts.where((F.col("n") >= min_count) | F.col("word").isNull()))


def count_phrases(texts: DataFrame, size: int, table: np.ndarray, min_count: int) -> DataFrame:
    """(words, n) of frequent phrases of ``size`` words, of those whose parts the filter lets through.

    Pairs need frequent words. Longer phrases need frequent pairs, and a start
    or an end worth extending.
    """
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for rows, data, offsets in utf8_blocks(batches):
            _, _, codes, _, piece = _coded(rows, data, offsets)
            if len(codes) < size:
                continue
            at = np.flatnonzero(piece[size - 1 :] == piece[: len(piece) - size + 1])
            known = min(2, size - 1)
            frequent = _has(table, np.stack([codes[k : len(codes) - known + 1 + k] for k in range(known)], axis=1), FREQUENT)
            for k in range(size - known + 1):
                at = at[frequent[at + k]]
            phrases = np.stack([codes[at + k] for k in range(size)], axis=1)
            if size > 2:
                phrases = phrases[_has(table, phrases[:, :-1], RIGHT) | _has(table, phrases[:, 1:], LEFT)]
            _, first, n = np.unique(phrase_keys(phrases, 0), return_index=True, return_counts=True)
            words = pa.array(phrases[first].view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(words) + 1, size), pa.int32()), words)
            yield pa.RecordBatch.from_arrays([lists, pa.array(n)], names=["words", "n"])

    counts = texts.mapInArrow(run, "words array<bigint>, n bigint").groupBy("words").agg(F.sum("n").alias("n"))
    return cut_lineage(counts.where(F.col("n") >= min_count))


def _ratio(a: Column, rest: Column) -> Column:
    """``SCALE`` * a / rest, rounded down, exact beyond 64 bits."""
    return F.call_function("div", a.cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(19,0)"), rest.cast("decimal(38,0)"))


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(words, a, l, r, score, k): each phrase with its weakest cut.

    ``counts`` is (words, n). A phrase with a part that is not in it is left
    out: parts are counted wherever the phrase's score can matter.
    """
    size = F.size("words")
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left, right = counts.toDF("left", "l"), counts.toDF("right", "r")
    cuts = cuts.withColumn("left", F.slice("words", 1, F.col("k"))).withColumn(
        "right", F.slice("words", F.col("k") + 1, size - F.col("k"))
    )
    parts = cuts.join(left, "left").join(right, "right").withColumn("score", _ratio(F.col("a"), F.col("l") + F.col("r")))
    weakest = parts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.count(F.lit(1)).alias("cuts"))
    return weakest.where("cuts = size(words) - 1").select("words", "a", "cut.*")


def _extendable(phrases: DataFrame, words: DataFrame, floors: DataFrame) -> DataFrame:
    """(words, kind) for each phrase whose bound to the right or left reaches its language's floor."""
    first = words.select(F.col("code").alias("first"), F.col("n").alias("first_n"), "lang")
    last = words.select(F.col("code").alias("last"), F.col("n").alias("last_n"))
    bound = (
        phrases.withColumns({"first": F.element_at("words", 1), "last": F.element_at("words", -1)})
        .join(first, "first")
        .join(last, "last")
        .join(floors, "lang")
    )
    kinds = [
        F.when(_ratio(F.col("n"), F.col("n") + F.col(end)) >= F.col("floor"), F.lit(kind))
        for end, kind in (("first_n", RIGHT), ("last_n", LEFT))
    ]
    return bound.select("words", F.explode(F.array_compact(F.array(*kinds))).alias("kind"))


def _floors(scores: DataFrame, rank: int) -> DataFrame:
    """(lang, floor): the score that ``rank`` phrases of a language reach, or 0."""
    per_score = scores.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return per_score.withColumn("reached", reached).groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("reached") >= rank, F.col("score"))), F.lit(0)).alias("floor")
    )


def _survivors(scored: DataFrame, longer: DataFrame, contained: int) -> DataFrame:
    """The phrases of which no phrase longer by a word has ``contained`` % of the occurrences.

    A phrase longer by more words would have one in between that is as common.
    """
    size = F.size("words")
    inside = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)))
    around = longer.select(inside.alias("words"), "n").groupBy("words").agg(F.max("n").alias("around"))
    share = F.lit(100).cast("decimal(19,0)") * F.coalesce("around", F.lit(0)).cast("decimal(19,0)")
    return scored.join(around, "words", "left").where(
        share < F.lit(contained).cast("decimal(19,0)") * F.col("a").cast("decimal(19,0)")
    ).drop("around")


def find_collocations(
    docs: DataFrame,
    limit: int = 2000,
    min_count: int = 30,
    contained: int = 80,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The best ``limit`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Words are separated by spaces and tabs, and phrases of two to four words
    lie between line ends and the marks ``.,;:!?``; A-Z count as lower case. A
    phrase has a >= ``min_count`` occurrences, and l and r are those of its parts
    at the cut where 2,000,000 * a / (l + r), rounded down, is lowest: its score.
    Of equally low cuts the first counts. Phrases are left out if a longer one
    around them has ``contained`` % of their occurrences. Equal scores are ranked
    by a, then by phrase. n is the number of words of the language.

    A NULL language is ``und``, and NULL texts are empty; repeated rows count
    each. Other columns are ignored. Words are told apart by 64-bit hashes.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    counted = count_words(texts, min_count)
    words = counted.where("word IS NOT NULL")
    singles = words.select(F.array("code").alias("words"), "n")
    pairs = count_phrases(texts, 2, known_phrases(singles.select("words", F.lit(FREQUENT).alias("kind"))), min_count)
    lang_of = words.select(F.col("code").alias("first"), "lang")

    def in_language(scored: DataFrame) -> DataFrame:
        return scored.withColumn("first", F.element_at("words", 1)).join(lang_of, "first").drop("first")

    pair_scores = cut_lineage(in_language(score_phrases(pairs, singles)))
    frequent = pairs.select("words", F.lit(FREQUENT).alias("kind"))
    settled: list[DataFrame] = []
    rank = 2 * limit
    floors = cut_lineage(_floors(pair_scores, rank))
    while not floors.isEmpty():
        levels = [singles, pairs]
        for size in range(3, MAX_WORDS + 1):
            table = known_phrases(frequent.unionByName(_extendable(levels[-1], words, floors)))
            levels.append(count_phrases(texts, size, table, min_count))
        counts, grown = reduce(DataFrame.unionByName, levels), reduce(DataFrame.unionByName, levels[2:])
        scores = pair_scores.unionByName(in_language(score_phrases(grown, counts)))
        reached = scores.join(floors, "lang").where("score >= floor")
        found = cut_lineage(_survivors(reached, grown, contained))
        enough = floors.join(found.groupBy("lang").agg(F.count(F.lit(1)).alias("found")), "lang", "left")
        done = (F.col("floor") == 0) | (F.coalesce("found", F.lit(0)) >= limit)
        enough = cut_lineage(enough.withColumn("done", done))
        settled.append(found.join(enough.where("done").select("lang"), "lang", "left_semi"))
        rank *= 4
        floors = cut_lineage(_floors(pair_scores, rank).join(enough.where("NOT done").select("lang"), "lang", "left_semi"))
    if not settled:
        settled = [pair_scores.withColumn("floor", F.lit(0))]
    best = reduce(DataFrame.unionByName, settled)
    spelled = best.select("*", F.posexplode("words").alias("at", "code")).join(words.select("code", "word"), "code")
    spelled = spelled.groupBy("lang", "words", "score", "a", "l", "r").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counted.where("word IS NULL").select("lang", F.col("n").alias("n"))
    return (
        spelled.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= limit)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score"))
    )
