"""Incremental, restartable ingestion of saved stargazer pages.

Pages arrive in any order. Whether a page's elements count depends on the
listing's stop page, which may arrive later. So the stream parses each page
once, when it arrives, and appends its elements, or the mark that it is a stop
page, to a Parquet table; the file sink's own log makes that exactly-once across
restarts. Readers take the smallest stop page of each listing and leave out
what lies at or after it. Once every page has arrived, the result equals batch
ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.session import work_path
from starlens.sources import pages as pg
from starlens.sources.tables import table_path
from starlens.streaming.jobs import _await, _trigger, stream_source

LISTING = list(pg.STAR_LISTING)


def run_resumable_page_ingestion(
    spark: SparkSession, pages_path: str, out_path: str, once: bool = True, files_per_batch: int | None = None
):
    """Start the incremental ingestion of ``pages_path`` into ``out_path``.

    Restarting with the same ``out_path`` resumes from the checkpoint.
    """
    w = (
        pg.parsed_star_pages(stream_source(spark, pages_path, files_per_batch))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_path}/_checkpoint")
        .option("path", f"{out_path}/pages")
        .outputMode("append")
    )
    return _trigger(w, once).start()


def read_ingested_events(spark: SparkSession, out_path: str) -> DataFrame:
    """The current events: the elements of every page before its listing's stop page, copies of a page counted once."""
    pages = spark.read.parquet(f"{out_path}/pages")
    stops = pages.where("is_stop").groupBy(*LISTING).agg(F.min("page").alias("stop_page"))
    kept = (
        pages.where("not is_stop")
        .dropDuplicates([*LISTING, "page"])
        .join(stops, LISTING, "left")
        .where("stop_page IS NULL OR page < stop_page")
    )
    return kept.select(
        "crawl_id", F.concat("owner", F.lit("/"), "repo").alias("starred_repo"), "page", F.posexplode("items").alias("item_index", "item")
    ).select("crawl_id", "starred_repo", "page", "item_index", "item.starred_at", "item.login", "item.user_id")


def resume_page_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Stargazer pages ingested incrementally into a durable events table, then read back."""
    out = work_path(spark, "resume-pages")
    _await(run_resumable_page_ingestion(spark, table_path(folder, "star_pages"), out))
    return read_ingested_events(spark, out)
