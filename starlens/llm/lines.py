"""Drop lines that many documents share: menus, licence notes, footers and other boilerplate.

Only built-in DataFrame functions run here. A first pass explodes each
document's distinct line keys and counts documents per key; a second finds
where the frequent keys stand, and each document is put together again from
the positions that are left. Only hashes and positions are shuffled until the
document's own text meets its dropped positions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import SPACES, join_documents, keyed_texts
from starlens.session import cut_lineage


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case, other letters as they are. Plain ASCII text takes the fast way."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(translated)


def line_keys(text: Column, min_chars: int) -> Column:
    """For each line of a text, the 64-bit hash of its trimmed lower-case form; NULL for shorter ones."""

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACES))
        return F.when(F.length(bare) >= min_chars, F.xxhash64(bare))

    return F.transform(F.split(_lower_ascii(text), "\n"), key)


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) with every line dropped that ``min_docs`` documents or more contain.

    Lines are compared without white space at the ends and without regard to
    the case of A-Z; keys under ``min_chars`` characters are never dropped. All
    occurrences go, in every document; the other lines stay as they are,
    joined by line feeds. A NULL or empty text is one empty line, and a text
    that loses all lines becomes empty. Each row counts as a document, so
    repeated rows add up. Other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    # Both are written out: the keys are read twice, and the join below is
    # between two plain shuffles, which adaptive execution can split where one
    # line fills a partition.
    keys = cut_lineage(texts.select("doc_id", "text_hash", line_keys(F.col("text"), min_chars).alias("keys")))
    common = cut_lineage(
        keys.select(F.explode(F.array_distinct("keys")).alias("key"))
        .where("key is not null")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("docs"))
        .where(F.col("docs") >= min_docs)
        .select("key")
    )
    drops = (
        keys.select("doc_id", "text_hash", F.posexplode("keys").alias("line", "key"))
        .join(common, "key", "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line").alias("dropped"))
    )
    lines = join_documents(texts, drops, "left").select(
        "doc_id", "text", "dropped", F.split("text", "\n").alias("lines")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return lines.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
        .alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
