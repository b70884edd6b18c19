"""Star-table quality and activity jobs: duplicates, pairs, names, loading lag, sessions.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame over
``<folder>/star_facts.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.operators import activity as act
from starlens.sources.sinks import write_table
from starlens.sources.tables import star_facts


def dedupe_star_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The star table without exactly repeated rows (all four columns, NULL equal to NULL)."""
    return star_facts(spark, folder).select("starred_at", "login", "starred_repo", "ingested_at").distinct()


DEDUPE_STAR_FACTS_SQL = """
SELECT DISTINCT starred_at, login, starred_repo, ingested_at FROM star_facts
"""


def run_dedupe(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the deduplicated star table."""
    write_table(dedupe_star_facts(spark, folder), out_path)


def latest_star_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and repository: star rows, distinct star times, first and latest star."""
    return act.pair_summary(star_facts(spark, folder))


LATEST_STAR_PER_PAIR_SQL = """
SELECT login, starred_repo, CAST(count(*) AS BIGINT) AS stars,
       CAST(count(DISTINCT starred_at) AS INTEGER) AS distinct_times,
       min(starred_at) AS first_starred_at, max(starred_at) AS last_starred_at
FROM star_facts WHERE login IS NOT NULL AND starred_repo IS NOT NULL GROUP BY 1, 2
"""


def repo_name_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repository names that differ only in letter case, with their row counts."""
    return act.case_conflicts(star_facts(spark, folder))


def ingestion_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of loading: rows, late rows (over 30 days) and the largest lag."""
    return act.ingestion_lag_report(star_facts(spark, folder))


INGESTION_LAG_REPORT_SQL = """
SELECT CAST(date_trunc('month', ingested_at AT TIME ZONE 'UTC') AS DATE) AS ingest_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag > 2592000) AS BIGINT) AS late_rows,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM (SELECT ingested_at, floor((epoch_us(ingested_at) - epoch_us(starred_at)) / 1000000.0) AS lag FROM star_facts)
GROUP BY 1
"""


def ingestion_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loading lag per repository."""
    return act.ingestion_lag_quantiles(star_facts(spark, folder))


def user_star_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's stars grouped into sessions split by more than 30 minutes of inactivity."""
    return act.star_sessions(star_facts(spark, folder), gap_seconds=1800)


USER_STAR_SESSIONS_SQL = """
WITH r AS (
  SELECT login, starred_repo, starred_at,
         lag(starred_at) OVER (PARTITION BY login ORDER BY starred_at) AS prev
  FROM star_facts WHERE login IS NOT NULL AND login <> ''
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(starred_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY login ORDER BY starred_at ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT login, min(starred_at) AS session_start, max(starred_at) AS session_end, CAST(count(*) AS BIGINT) AS stars,
       CAST(count(DISTINCT starred_repo) AS INTEGER) AS repos
FROM s GROUP BY login, sid
"""


def rapid_starring_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users who starred five or more distinct repositories within ten minutes."""
    return act.rapid_starring(star_facts(spark, folder), min_repos=5, window_seconds=600)


RAPID_STARRING_USERS_SQL = """
WITH r AS (SELECT login, starred_repo, starred_at FROM star_facts WHERE login IS NOT NULL AND login <> ''),
w AS (
  SELECT a.login, a.starred_at AS t, count(DISTINCT b.starred_repo) AS repos
  FROM (SELECT DISTINCT login, starred_at FROM r) a
  JOIN r b ON a.login = b.login AND b.starred_at >= a.starred_at
           AND epoch_us(b.starred_at) <= epoch_us(a.starred_at) + 600000000
  GROUP BY 1, 2
)
SELECT login, min(t) AS window_start, CAST(arg_min(repos, t) AS INTEGER) AS repos
FROM w WHERE repos >= 5 GROUP BY 1
"""
