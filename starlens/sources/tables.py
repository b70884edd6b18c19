"""Readers for the tables the jobs work on.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. The readers
only name the dataset; Catalyst prunes columns (including nested fields of the
``user`` struct) and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.schemas import STAR_EVENT
from starlens.session import use_utc

TABLES = (
    "star_facts",
    "star_events",
    "star_pages",
    "starred_pages",
    "profile_responses",
    "watchlist",
    "account_snapshots",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def star_facts(spark: SparkSession, folder: str) -> DataFrame:
    """(starred_at, login, starred_repo, ingested_at)."""
    return read_table(spark, folder, "star_facts")


def star_events(spark: SparkSession, folder: str) -> DataFrame:
    """(starred_repo, starred_at, user struct, other_starred_repos)."""
    return read_table(spark, folder, "star_events")


def star_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved "who starred owner/repo" responses."""
    return read_table(spark, folder, "star_pages")


def starred_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved "what did user X star" responses."""
    return read_table(spark, folder, "starred_pages")


def profile_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Saved "profile of user X" responses, one per attempt."""
    return read_table(spark, folder, "profile_responses")


def account_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """(login, taken_at, profile struct, starred_repos): accounts as they stood at several times."""
    return read_table(spark, folder, "account_snapshots")


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories to track."""
    return read_table(spark, folder, "watchlist")


def read_events_jsonl(spark: SparkSession, path: str, schema=STAR_EVENT, *, fail_fast: bool = True) -> DataFrame:
    """Star events stored one JSON object per line, read with an explicit schema.

    ``fail_fast`` stops the job on a malformed line instead of silently turning
    it into NULLs.
    """
    use_utc(spark)
    reader = spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    if fail_fast:
        reader = reader.option("mode", "FAILFAST")
    return reader.json(path)
