"""Incremental jobs stopped and restarted mid-stream end with the batch result."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from starlens.operators.events import flatten_other_repos, flatten_summary
from starlens.operators.growth import cumulative_stars
from starlens.sources import pages as pg
from starlens.sources.profiles import first_profiles
from starlens.streaming.pages import read_ingested_events, run_resumable_page_ingestion
from tests.oracle import normalise, spark_rows


def _write_in_batches(spark, df, folder, n_batches, seed=7):
    """Split ``df`` into ``n_batches`` files in a shuffled order of rows."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // n_batches + 1)
    parts = [rows[i : i + size] for i in range(0, len(rows), size)]
    for i, part in enumerate(parts):
        tmp = os.path.join(folder, f"tmp{i:03d}")
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(tmp)
        (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(os.path.join(tmp, name), os.path.join(folder, f"part{i:03d}.parquet"))
    return len(parts)


def test_page_ingestion_survives_restarts_and_late_stop_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/star_pages.parquet")
    work = tempfile.mkdtemp(prefix="pages-stream-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    staged = os.path.join(work, "staged")
    n = _write_in_batches(spark, pages, staged, 6)
    out = os.path.join(work, "out")
    # Move parts into the watched folder a few at a time, restarting the job each time.
    for i in range(n):
        os.rename(os.path.join(staged, f"part{i:03d}.parquet"), os.path.join(src, f"part{i:03d}.parquet"))
        if i % 2 == 1 or i == n - 1:
            q = run_resumable_page_ingestion(spark, src, out, once=True, files_per_batch=1)
            q.awaitTermination()
            assert q.exception() is None
    got = normalise(spark_rows(read_ingested_events(spark, out)))
    want = normalise(spark_rows(pg.ingest_star_pages(pages)))
    assert got == want


def _stage(spark, rows, folder, name):
    """Write one Parquet file of fact rows into ``folder`` (a new file for the stream)."""
    tmp = os.path.join(folder, f"_{name}")
    df = spark.createDataFrame(rows, "starred_at timestamp, login string, starred_repo string")
    df.coalesce(1).write.parquet(tmp)
    (part,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
