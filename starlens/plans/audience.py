"""Audience jobs: distinct stargazers, sketches, overlaps, cohorts and adoption order.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame over the
tables in ``folder``. ``*_SQL`` constants state the exact result in SQL
(DuckDB dialect) for the tests; sketch-based jobs match them while audiences
stay within the sketch's exact range (2^14 logins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators import audience as a
from starlens.session import work_path
from starlens.sources.sinks import write_jsonl
from starlens.sources.tables import read_events_jsonl, star_events, star_facts, watchlist

DEFAULT_REPO_A = "OrcaStream/orca"
DEFAULT_REPO_B = "cobalt-stream/cobalt"

# Shared SQL: the distinct (login, repository) audience pairs.
_AUD = """
aud AS (
  SELECT DISTINCT login, starred_repo FROM star_facts
  WHERE login IS NOT NULL AND login <> '' AND starred_repo IS NOT NULL
)"""


def repo_distinct_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Stars and distinct stargazers per repository."""
    return a.distinct_stargazers(star_facts(spark, folder))


REPO_DISTINCT_STARGAZERS_SQL = """
SELECT starred_repo, CAST(count(*) AS BIGINT) AS stars,
       CAST(count(DISTINCT CASE WHEN login <> '' THEN login END) AS BIGINT) AS stargazers
FROM star_facts WHERE starred_repo IS NOT NULL GROUP BY 1
"""


def audience_sizes_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated audience size per repository from theta sketches of size 2^14."""
    return a.audience_size_estimates(star_facts(spark, folder))


AUDIENCE_SIZES_ESTIMATE_SQL = f"""
WITH {_AUD}
SELECT r.starred_repo, CAST(coalesce(n, 0) AS BIGINT) AS stargazers_estimate
FROM (SELECT DISTINCT starred_repo FROM star_facts WHERE starred_repo IS NOT NULL) r
LEFT JOIN (SELECT starred_repo, count(*) AS n FROM aud GROUP BY 1) c USING (starred_repo)
"""


def exact_audience_overlap(
    spark: SparkSession, folder: str, repo_a: str = DEFAULT_REPO_A, repo_b: str = DEFAULT_REPO_B
) -> DataFrame:
    """Users who starred both of two repositories."""
    return a.exact_overlap(star_facts(spark, folder), repo_a, repo_b)


EXACT_AUDIENCE_OVERLAP_SQL = f"""
WITH {_AUD}
SELECT '{DEFAULT_REPO_A}' AS repo_a, '{DEFAULT_REPO_B}' AS repo_b, CAST(count(*) AS BIGINT) AS shared
FROM aud x JOIN aud y ON x.login = y.login
WHERE x.starred_repo = '{DEFAULT_REPO_A}' AND y.starred_repo = '{DEFAULT_REPO_B}'
"""


def audience_overlap_estimate(
    spark: SparkSession, folder: str, repo_a: str = DEFAULT_REPO_A, repo_b: str = DEFAULT_REPO_B
) -> DataFrame:
    """Estimated shared stargazers of two repositories by intersecting theta sketches, one scan."""
    return a.overlap_estimate(star_facts(spark, folder), repo_a, repo_b)


AUDIENCE_OVERLAP_ESTIMATE_SQL = EXACT_AUDIENCE_OVERLAP_SQL.replace("AS shared", "AS shared_estimate")


def pairwise_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared stargazers and Jaccard similarity for every pair of repositories."""
    return a.pairwise_overlap(star_facts(spark, folder))


PAIRWISE_AUDIENCE_OVERLAP_SQL = f"""
WITH {_AUD},
sizes AS (SELECT starred_repo, count(*) AS n FROM aud GROUP BY 1),
shared AS (
  SELECT x.starred_repo AS repo_a, y.starred_repo AS repo_b, count(*) AS shared
  FROM aud x JOIN aud y ON x.login = y.login AND x.starred_repo < y.starred_repo
  GROUP BY 1, 2
)
SELECT repo_a, repo_b, CAST(sa.n AS BIGINT) AS users_a, CAST(sb.n AS BIGINT) AS users_b,
       CAST(shared AS BIGINT) AS shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.starred_repo = repo_a JOIN sizes sb ON sb.starred_repo = repo_b
"""


def pairwise_overlap_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated shared stargazers for every pair of watched repositories."""
    return a.pairwise_overlap_sketch(star_facts(spark, folder), watchlist(spark, folder))


PAIRWISE_OVERLAP_SKETCH_SQL = f"""
WITH {_AUD},
w AS (SELECT DISTINCT starred_repo FROM watchlist WHERE starred_repo IS NOT NULL)
SELECT wa.starred_repo AS repo_a, wb.starred_repo AS repo_b,
       CAST((SELECT count(*) FROM aud x JOIN aud y ON x.login = y.login
             WHERE x.starred_repo = wa.starred_repo AND y.starred_repo = wb.starred_repo) AS BIGINT)
         AS shared_estimate
FROM w wa JOIN w wb ON wa.starred_repo < wb.starred_repo
"""


def exclusive_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched repository: stargazers, and those who starred no other watched repository."""
    return a.exclusive_stargazers(star_facts(spark, folder), watchlist(spark, folder))


EXCLUSIVE_STARGAZERS_SQL = f"""
WITH {_AUD},
w AS (SELECT DISTINCT starred_repo FROM watchlist WHERE starred_repo IS NOT NULL),
wa AS (SELECT aud.* FROM aud JOIN w USING (starred_repo)),
per_user AS (SELECT login, count(*) AS k FROM wa GROUP BY 1)
SELECT starred_repo, CAST(count(*) AS BIGINT) AS stargazers,
       CAST(sum(CASE WHEN k = 1 THEN 1 ELSE 0 END) AS BIGINT) AS exclusive
FROM wa JOIN per_user USING (login) GROUP BY 1
"""


def user_repo_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many users starred n distinct repositories, per n."""
    return a.repo_count_histogram(star_facts(spark, folder))


USER_REPO_COUNT_HISTOGRAM_SQL = """
SELECT CAST(n AS INTEGER) AS n_repos, CAST(count(*) AS BIGINT) AS users
FROM (SELECT login, count(DISTINCT starred_repo) AS n FROM star_facts
      WHERE login IS NOT NULL AND login <> '' GROUP BY 1) GROUP BY 1
"""


def adoption_order_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordered repository pair: users who starred the first strictly before the second."""
    return a.adoption_order(star_facts(spark, folder))


ADOPTION_ORDER_PAIRS_SQL = """
WITH f AS (
  SELECT login, starred_repo, min(starred_at) AS t FROM star_facts
  WHERE login IS NOT NULL AND login <> '' AND starred_repo IS NOT NULL GROUP BY 1, 2
)
SELECT x.starred_repo AS repo_first, y.starred_repo AS repo_second, CAST(count(*) AS BIGINT) AS users
FROM f x JOIN f y ON x.login = y.login AND x.starred_repo <> y.starred_repo AND x.t < y.t
GROUP BY 1, 2
"""


def new_stargazers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: users starring anything for the first time, and the running total of users."""
    return a.new_users_monthly(star_facts(spark, folder))


NEW_STARGAZERS_MONTHLY_SQL = """
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS date_month
  FROM (SELECT CAST(date_trunc('month', starred_at AT TIME ZONE 'UTC') AS DATE) AS m FROM star_facts)
),
firsts AS (
  SELECT CAST(date_trunc('month', min(starred_at) AT TIME ZONE 'UTC') AS DATE) AS m
  FROM star_facts WHERE login IS NOT NULL AND login <> '' GROUP BY login
)
SELECT date_month,
       CAST((SELECT count(*) FROM firsts WHERE m = date_month) AS BIGINT) AS new_users,
       CAST((SELECT count(*) FROM firsts WHERE m <= date_month) AS BIGINT) AS total_users
FROM cal
"""


def cumulative_distinct_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of distinct stargazers per repository and month, from its first star on."""
    return a.cumulative_distinct(star_facts(spark, folder))


CUMULATIVE_DISTINCT_STARGAZERS_SQL = """
WITH f AS (
  SELECT CAST(date_trunc('month', starred_at AT TIME ZONE 'UTC') AS DATE) AS m, login, starred_repo
  FROM star_facts
),
cal AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS date_month FROM f),
starts AS (SELECT starred_repo, min(m) AS first_m FROM f WHERE starred_repo IS NOT NULL GROUP BY 1),
firsts AS (
  SELECT starred_repo, min(m) AS m FROM f
  WHERE starred_repo IS NOT NULL AND login IS NOT NULL AND login <> '' GROUP BY starred_repo, login
)
SELECT cal.date_month, starts.starred_repo,
       CAST((SELECT count(*) FROM firsts
             WHERE firsts.starred_repo = starts.starred_repo AND firsts.m <= cal.date_month) AS BIGINT)
         AS stargazers
FROM cal JOIN starts ON cal.date_month >= starts.first_m
"""


def approx_distinct_stargazers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct stargazers per repository per month (theta sketches, exact up to 16,384 logins)."""
    return a.approx_monthly_audience(star_facts(spark, folder))


def _flat_events(spark: SparkSession, folder: str) -> DataFrame:
    ev = star_events(spark, folder)
    return ev.select("starred_at", F.col("user.login").alias("login"), "starred_repo")


def user_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's starred repositories, sorted, duplicates kept, ordered by login."""
    return a.user_cohorts(_flat_events(spark, folder))


USER_COHORTS_SQL = """
SELECT "user".login AS login, list_sort(list(starred_repo), 'ASC', 'NULLS FIRST') AS repos
FROM star_events GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def top_co_starred_repos(spark: SparkSession, folder: str) -> DataFrame:
    """For each repository, the ten other repositories most often starred by its stargazers."""
    return a.top_co_starred(star_events(spark, folder), k=10)


TOP_CO_STARRED_REPOS_SQL = """
WITH c AS (
  SELECT starred_repo, other_repo, count(DISTINCT login) AS users
  FROM (SELECT starred_repo, "user".login AS login, unnest(other_starred_repos) AS other_repo
        FROM star_events WHERE "user".login IS NOT NULL)
  WHERE other_repo IS NOT NULL AND other_repo <> starred_repo
  GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY starred_repo ORDER BY users DESC, other_repo ASC) AS rank FROM c
)
SELECT starred_repo, CAST(rank AS INTEGER) AS rank, other_repo, CAST(users AS BIGINT) AS users
FROM r WHERE rank <= 10
"""


def approx_top_other_repos(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 repositories most often listed among users' other starred repositories."""
    return a.top_listed_other_repos(star_events(spark, folder), k=20)


APPROX_TOP_OTHER_REPOS_SQL = """
SELECT other_repo, CAST(count(*) AS BIGINT) AS count_estimate
FROM (SELECT unnest(other_starred_repos) AS other_repo FROM star_events)
WHERE other_repo IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 20
"""


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users grouped by the month of their first star, and how many star again in each later month."""
    return a.cohort_retention(star_facts(spark, folder))


MONTHLY_COHORT_RETENTION_SQL = """
WITH act AS (
  SELECT DISTINCT login, CAST(date_trunc('month', starred_at AT TIME ZONE 'UTC') AS DATE) AS m
  FROM star_facts WHERE login IS NOT NULL AND login <> '' AND starred_at IS NOT NULL
),
firsts AS (SELECT login, min(m) AS cohort_month FROM act GROUP BY login),
counts AS (
  SELECT f.cohort_month, a.m, count(*) AS active_users
  FROM act a JOIN firsts f USING (login) GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, c.m) AS INTEGER) AS months_since,
       CAST(c.active_users AS BIGINT) AS active_users,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       c.active_users / s.cohort_size AS retention
FROM counts c JOIN sizes s USING (cohort_month)
"""


def run_user_cohorts(spark: SparkSession, events_path: str, out_path: str) -> None:
    """Write cohorts of JSON-lines star events as one JSON object per login, in login order."""
    events = read_events_jsonl(spark, events_path)
    flat = events.select("starred_at", F.col("user.login").alias("login"), "starred_repo")
    write_jsonl(a.user_cohorts(flat), out_path)


def star_totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Stars and stargazers from the whole ecosystem down to one repository's month, in one table."""
    return a.totals_by_level(star_facts(spark, folder))


STAR_TOTALS_BY_LEVEL_SQL = """
WITH f AS (
  SELECT split_part(starred_repo, '/', 1) AS owner, starred_repo, nullif(login, '') AS login,
         CAST(year(starred_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(starred_at AT TIME ZONE 'UTC') AS INTEGER) AS month
  FROM star_facts
)
SELECT CASE WHEN grouping(starred_repo) = 0 THEN 'repository' WHEN grouping(owner) = 0 THEN 'owner' ELSE 'all' END AS scope,
       CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS period,
       owner, starred_repo, year, month, count(*) AS stars, count(DISTINCT login) AS stargazers
FROM f
GROUP BY GROUPING SETS ((), (year), (year, month), (owner), (owner, year), (owner, year, month),
  (owner, starred_repo), (owner, starred_repo, year), (owner, starred_repo, year, month))
"""


def run_add_daily_audiences(facts: DataFrame, store_path: str) -> None:
    """Add newly loaded fact rows, late ones included, to the stored daily audience summaries.

    Summaries are appended and merged when they are read, so adding the same
    rows again, as after a failed run, changes no answer.
    """
    a.daily_audiences(facts).repartitionByRange("day").write.mode("append").parquet(store_path)


def stored_period_audience(spark: SparkSession, store_path: str, from_day: str, to_day: str) -> DataFrame:
    """Estimated stargazers of each repository in a period, and how many were new, from stored summaries."""
    return a.period_audiences(spark.read.parquet(store_path), from_day, to_day)


def period_audience(
    spark: SparkSession, folder: str, from_day: str = "2023-01-01", to_day: str = "2023-12-31"
) -> DataFrame:
    """Summarise the fact table by day, then answer a period from the summaries alone."""
    store = work_path(spark, "daily-audiences")
    run_add_daily_audiences(star_facts(spark, folder), store)
    return stored_period_audience(spark, store, from_day, to_day)


# Exact while a repository's audience stays within the sketch's exact range.
PERIOD_AUDIENCE_SQL = """
WITH f AS (
  SELECT DISTINCT starred_repo, login, CAST(starred_at AT TIME ZONE 'UTC' AS DATE) AS day FROM star_facts
  WHERE starred_repo IS NOT NULL AND login IS NOT NULL AND login <> ''
),
u AS (
  SELECT starred_repo, login, min(day) AS first_day, bool_or(day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') AS active
  FROM f GROUP BY 1, 2
)
SELECT starred_repo, count(*) AS stargazers_estimate, count(*) FILTER (first_day >= DATE '2023-01-01') AS new_estimate
FROM u WHERE active GROUP BY 1
"""
