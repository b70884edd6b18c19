"""Hand-worked fixtures for the sinks and the event projections, and plan-shape checks."""

from __future__ import annotations

import contextlib
import glob
import io
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.operators import events as ev
from starlens.operators import growth as g
from starlens.plans import audience, growth, ingest, profiles, quality


def _part_bytes(folder: str) -> bytes:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return b"".join(open(p, "rb").read() for p in parts)


def _events(spark, rows):
    user = T.StructType(
        [T.StructField(n, T.StringType()) for n in ("login", "email", "name", "twitter_username", "blog", "location")]
        + [T.StructField("id", T.LongType())]
    )
    schema = T.StructType(
        [
            T.StructField("starred_at", T.TimestampType()),
            T.StructField("user", user),
            T.StructField("starred_repo", T.StringType()),
            T.StructField("other_starred_repos", T.ArrayType(T.StringType())),
        ]
    )
    return spark.createDataFrame(rows, schema)


def test_contacts_delete_line_feeds_only(spark):
    # Made-up contact details for the test.
    user = ("ann", "ann@example.test", "A\nB", None, "", "p\r\nq", 1)
    row = ev.contacts(_events(spark, [(None, user, "acme/db", None)])).first()
    assert row["name"] == "AB"
    assert row["location"] == "p\rq"
    assert row["blog"] == ""
    assert row["twitter_username"] is None


def test_flatten_keeps_repeats_and_own_repository(spark):
    user = ("ann", None, None, None, None, None, 1)
    events = _events(
        spark,
        [
            (None, user, "acme/db", ["x/a", "x/a", "acme/db"]),
            (None, user, "acme/db", []),
            (None, user, "acme/db", None),
        ],
    )
    flat = ev.flatten_other_repos(events)
    assert "other_starred_repos" not in flat.columns
    assert sorted(r["other_repo"] for r in flat.collect()) == ["acme/db", "x/a", "x/a"]


BATCH_JOBS = [
    growth.monthly_star_counts,
    growth.month_calendar,
    growth.month_repo_canvas,
    growth.cumulative_stars_dense,
    growth.cumulative_stars_sparse,
    growth.cumulative_stars_forward,
    growth.monthly_growth_rate,
    growth.repo_monthly_rank,
    growth.monthly_star_share,
    growth.daily_star_counts_dense,
    growth.quiet_month_runs,
    growth.star_milestones,
    audience.repo_distinct_stargazers,
    audience.audience_sizes_estimate,
    audience.audience_overlap_estimate,
    audience.exclusive_stargazers,
    audience.user_repo_count_histogram,
    audience.new_stargazers_monthly,
    audience.cumulative_distinct_stargazers,
    audience.approx_distinct_stargazers_monthly,
    audience.user_cohorts,
    audience.monthly_cohort_retention,
    audience.top_co_starred_repos,
    audience.approx_top_other_repos,
    ingest.ingest_star_pages,
    ingest.crawl_page_audit,
    ingest.attach_other_repos,
    profiles.parse_profile_responses,
    profiles.enrich_star_events,
    profiles.export_contacts_csv,
    profiles.flatten_other_repos,
    profiles.profile_interests,
    quality.dedupe_star_facts,
    quality.user_star_sessions,
    quality.rapid_starring_users,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_plan_has_no_cartesian_product_or_row_udf(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_sketch_pairs_run_without_a_cartesian_product(spark, sf0001):
    pairs = audience.pairwise_overlap_sketch(spark, sf0001)
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


def test_fact_scans_read_only_the_needed_columns(spark, sf0001):
    plan = _plan(growth.cumulative_stars_dense(spark, sf0001))
    assert "ReadSchema: struct<starred_at:timestamp,starred_repo:string>" in plan
    assert "PushedFilters: [IsNotNull(starred_repo)]" in plan
    nested = _plan(ingest.attach_other_repos(spark, sf0001))
    assert "struct<login:string>" in nested


def test_dense_curve_does_not_depend_on_partitioning(spark, sf0001):
    facts = spark.read.parquet(f"{sf0001}/star_facts.parquet")
    base = sorted(g.cumulative_stars(facts, fill="all").collect())
    shuffled = sorted(g.cumulative_stars(facts.repartition(7, F.rand(3)), fill="all").collect())
    assert base == shuffled
