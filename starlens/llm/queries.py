"""The document operators applied to the ``documents`` table of a folder.

Each function takes (spark, folder) and returns a compact result: counts and
digests of what the operator returned, rather than the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import (
    collocations,
    decontamination,
    language_id,
    lines,
    neighbours,
    packing,
    quality,
    secrets,
    simhash,
    suffix_arrays,
    suffix_trees,
    token_files,
    tokens,
)
from starlens.session import work_path
from starlens.sources.tables import read_table


def cut_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans cut from each document because their 200-byte strings recur, and a digest of the rest."""
    cut = suffix_arrays.cut_repeated_bytes(read_table(spark, folder, "documents"), size=200)
    return cut.select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256")
    )


def cut_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words cut from each document because their 35-word windows recur, and a digest of the rest."""
    cut = suffix_trees.cut_repeated_words(read_table(spark, folder, "documents"), size=35)
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of each document, and its fingerprint in hexadecimal."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many ten or more documents share, and a digest of the rest."""
    left = lines.drop_common_lines(read_table(spark, folder, "documents"), min_docs=10, min_chars=1)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by known form, a digest of those, and all spans."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document, against references learned from the same table."""
    docs = read_table(spark, folder, "documents")
    return quality.apply_quality_rules(docs, quality.learn_references(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "language", "class_distance", "word_distance",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; every fifth, by a checksum of its id, is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing_table(read_table(spark, folder, "documents"))


def packing_table(docs: DataFrame) -> DataFrame:
    """The pieces of ``packing.pack``, with a checksum in place of their ids."""
    pieces = packing.pack(docs, tokens.tokenizer_file(), length=2048, end_id=1)
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and describe each document as read back from them."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokens.tokenizer_file(), end_id=0)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their places and numbers of edits."""
    return decontamination.find_benchmark_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), similarity=0.8
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a third of them, by a checksum of their id, is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = neighbours.fit(docs.where(~held_out).join(labels, "doc_id"), "quality")
    scored = neighbours.score_quality(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2000 phrases of each language, with the counts that their scores rest on."""
    return collocations.find_collocations(read_table(spark, folder, "documents"), limit=2000)
