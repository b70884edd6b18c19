"""Merging successive crawls into a current-stargazers table.

The table is keyed by (starred_repo, login). Merging a crawl inserts new
pairs, moves ``last_crawl_id`` forward for pairs listed again, and marks pairs
the repository's latest crawl no longer lists as not current. All fields are
min/max style, so merging is order-independent and re-applying a crawl
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_COLUMNS = ["starred_repo", "login", "starred_at", "first_crawl_id", "last_crawl_id", "repo_last_crawl_id"]


def crawl_states(star_pages: DataFrame) -> DataFrame:
    """(starred_repo, repo_last_crawl_id): the latest crawl that requested each repository."""
    return star_pages.groupBy(F.concat(F.col("owner"), F.lit("/"), F.col("repo")).alias("starred_repo")).agg(
        F.max("crawl_id").alias("repo_last_crawl_id")
    )


def _pairs(stars: DataFrame) -> DataFrame:
    per_crawl = (
        stars.where(F.col("login").isNotNull())
        .groupBy("starred_repo", "login", "crawl_id")
        .agg(F.min("starred_at").alias("starred_at"))
    )
    return per_crawl.groupBy("starred_repo", "login").agg(
        F.min("crawl_id").alias("first_crawl_id"),
        F.max("crawl_id").alias("last_crawl_id"),
        F.max_by("starred_at", "crawl_id").alias("starred_at"),
    )


def merge_crawls(current: DataFrame | None, stars: DataFrame, states: DataFrame) -> DataFrame:
    """Merge crawl results into the table; returns the table's public columns.

    ``stars`` are ingested stars (crawl_id, starred_repo, login, starred_at);
    ``states`` the crawls' (starred_repo, repo_last_crawl_id).
    """
    return merged_table(current, stars, states).select(
        "starred_repo",
        "login",
        "starred_at",
        "first_crawl_id",
        "last_crawl_id",
        (F.col("last_crawl_id") == F.col("repo_last_crawl_id")).alias("current"),
    )


def merged_table(current: DataFrame | None, stars: DataFrame, states: DataFrame) -> DataFrame:
    """The stored form of the merged table (keeps each repository's latest crawl id)."""
    incoming = _pairs(stars)
    latest = states
    if current is not None:
        old = current.select(*TABLE_COLUMNS)
        incoming = (
            old.drop("repo_last_crawl_id")
            .unionByName(incoming)
            .groupBy("starred_repo", "login")
            .agg(
                F.min("first_crawl_id").alias("first_crawl_id"),
                F.max("last_crawl_id").alias("last_crawl_id"),
                # A crawl merged in parts may list a pair twice; the earliest star counts, as within one part.
                F.min_by(
                    "starred_at", F.struct(-F.col("last_crawl_id"), F.col("starred_at").isNull(), F.col("starred_at"))
                ).alias("starred_at"),
            )
        )
        latest = (
            old.select("starred_repo", "repo_last_crawl_id")
            .unionByName(states)
            .groupBy("starred_repo")
            .agg(F.max("repo_last_crawl_id").alias("repo_last_crawl_id"))
        )
    return incoming.join(latest, "starred_repo", "left").select(*TABLE_COLUMNS)
