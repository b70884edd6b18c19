"""Batch jobs that write their results: round trips, idempotent merges and incremental merges."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F
from starlens.operators.crawls import merged_table
from starlens.plans import ingest, profiles, quality
from starlens.sources import profiles as pr
from tests.oracle import normalise, spark_rows


def _current_view(table):
    return table.select(
        "starred_repo",
        "login",
        "starred_at",
        "first_crawl_id",
        "last_crawl_id",
        (F.col("last_crawl_id") == F.col("repo_last_crawl_id")).alias("current"),
    )


def test_crawl_merge_is_idempotent_and_incremental(spark, sf001, tmp_path):
    pages_path = f"{sf001}/star_pages.parquet"
    want = normalise(spark_rows(ingest.upsert_star_facts_from_crawls(spark, sf001)))

    whole = str(tmp_path / "whole")
    once = normalise(spark_rows(_current_view(ingest.run_merge_crawls(spark, pages_path, whole))))
    twice = normalise(spark_rows(_current_view(ingest.run_merge_crawls(spark, pages_path, whole))))
    assert once == want
    assert twice == want

    # Crawl by crawl, in crawl order, into a second table.
    pages = spark.read.parquet(pages_path)
    crawl_ids = sorted(r[0] for r in pages.select("crawl_id").distinct().collect())
    stepwise = str(tmp_path / "stepwise")
    table = None
    for cid in crawl_ids:
        one = str(tmp_path / f"crawl-{cid}")
        pages.where(F.col("crawl_id") == cid).write.parquet(one)
        table = ingest.run_merge_crawls(spark, one, stepwise)
    assert normalise(spark_rows(_current_view(table))) == want


def test_profile_upsert_merges_in_parts_and_is_idempotent(spark, sf001, tmp_path):
    responses = spark.read.parquet(f"{sf001}/profile_responses.parquet")
    want = normalise(spark_rows(pr.merge_profiles(None, responses)))
    cut = responses.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    early, late = str(tmp_path / "early"), str(tmp_path / "late")
    responses.where(F.col("fetched_at") <= cut).write.parquet(early)
    responses.where((F.col("fetched_at") > cut) | F.col("fetched_at").isNull()).write.parquet(late)

    root = str(tmp_path / "profiles")
    profiles.run_upsert_profiles(spark, early, root)
    merged = profiles.run_upsert_profiles(spark, late, root)
    assert normalise(spark_rows(merged.select("login", "fetched_at", "attempt", "profile"))) == want
    again = profiles.run_upsert_profiles(spark, late, root)
    assert normalise(spark_rows(again.select("login", "fetched_at", "attempt", "profile"))) == want


def test_profile_table_and_quarantine_round_trip(spark, sf001, tmp_path):
    responses_path = f"{sf001}/profile_responses.parquet"
    responses = spark.read.parquet(responses_path)

    out = str(tmp_path / "profiles")
    profiles.run_parse_profiles(spark, responses_path, out)
    assert normalise(spark_rows(spark.read.parquet(out))) == normalise(spark_rows(pr.first_profiles(responses)))

    quarantine = str(tmp_path / "quarantine")
    profiles.run_validate_profiles(spark, responses_path, quarantine)
    back = spark.read.parquet(quarantine)
    assert back.columns == ["login", "attempt", "reason", "body"]
    assert normalise(spark_rows(back.select("login", "attempt", "reason"))) == normalise(
        spark_rows(profiles.validate_profile_responses(spark, sf001))
    )


def test_page_ingestion_writes_events_and_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "ingested")
    ingest.run_star_page_ingestion(spark, f"{sf001}/star_pages.parquet", out)
    got = spark.read.parquet(f"{out}/events").select(
        "crawl_id", "starred_repo", "page", "item_index", "starred_at", F.col("user.login"), F.col("user.id")
    )
    assert normalise(spark_rows(got)) == normalise(spark_rows(ingest.ingest_star_pages(spark, sf001)))
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() == ingest.quarantine_bad_pages(spark, sf001).count() > 0
    assert bad.where("body IS NULL").isEmpty()


def test_deduplicated_facts_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "deduped")
    quality.run_dedupe(spark, sf001, out)
    assert normalise(spark_rows(spark.read.parquet(out))) == normalise(spark_rows(quality.dedupe_star_facts(spark, sf001)))


def test_a_star_listed_twice_by_a_crawl_keeps_its_earliest_time(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    schema = "crawl_id long, starred_repo string, login string, starred_at timestamp"
    states = spark.createDataFrame([("a/x", 1)], "starred_repo string, repo_last_crawl_id long")
    for first, second in ((early, late), (late, early)):
        table = merged_table(None, spark.createDataFrame([(1, "a/x", "u", first)], schema), states)
        table = merged_table(table, spark.createDataFrame([(1, "a/x", "u", second)], schema), states)
        assert [r["starred_at"] for r in table.collect()] == [early]
