"""Growth-curve jobs over the star fact table.

Each job takes ``(spark, folder)``, reads ``<folder>/star_facts.parquet`` and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over a ``star_facts`` view (DuckDB dialect, UTC) and serve as
independent checks in the tests; the running totals there are written as
joins, not windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.operators import growth as g
from starlens.operators import phases
from starlens.sources.tables import star_facts

# Shared SQL prologue: the UTC month of every fact row.
_MONTHS = """
f AS (
  SELECT CAST(date_trunc('month', starred_at AT TIME ZONE 'UTC') AS DATE) AS m, starred_repo
  FROM star_facts
),
cal AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS date_month FROM f
),
counts AS (
  SELECT m, starred_repo, count(*) AS c FROM f WHERE starred_repo IS NOT NULL GROUP BY 1, 2
)"""


def monthly_star_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stars per repository per UTC month, ordered by month then repository."""
    return g.monthly_counts(star_facts(spark, folder)).orderBy("date_month", "starred_repo")


MONTHLY_STAR_COUNTS_SQL = f"""
WITH {_MONTHS}
SELECT m AS date_month, starred_repo, CAST(c AS BIGINT) AS count_monthly FROM counts ORDER BY 1, 2
"""


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every month of the star table's span, quiet months included."""
    return g.month_calendar(star_facts(spark, folder))


MONTH_CALENDAR_SQL = f"""
WITH {_MONTHS}
SELECT date_month FROM cal
"""


def month_repo_canvas(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar month paired with every repository of the star table."""
    return g.month_canvas(star_facts(spark, folder))


MONTH_REPO_CANVAS_SQL = f"""
WITH {_MONTHS}
SELECT date_month, starred_repo
FROM cal, (SELECT DISTINCT starred_repo FROM f WHERE starred_repo IS NOT NULL) r
"""


def cumulative_stars_dense(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship growth curve: running star totals for every month x repository."""
    return g.cumulative_stars(star_facts(spark, folder), fill="all")


CUMULATIVE_STARS_DENSE_SQL = f"""
WITH {_MONTHS}
SELECT cal.date_month, r.starred_repo,
       CAST((SELECT sum(c) FROM counts
             WHERE counts.starred_repo = r.starred_repo AND counts.m <= cal.date_month) AS BIGINT) AS sum_cume
FROM cal, (SELECT DISTINCT starred_repo FROM f WHERE starred_repo IS NOT NULL) r
ORDER BY 1, 2
"""


def cumulative_stars_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Running star totals only for months in which the repository got stars."""
    return g.cumulative_stars(star_facts(spark, folder), fill="none")


CUMULATIVE_STARS_SPARSE_SQL = f"""
WITH {_MONTHS}
SELECT a.m AS date_month, a.starred_repo, CAST(sum(b.c) AS BIGINT) AS sum_cume
FROM counts a JOIN counts b ON a.starred_repo = b.starred_repo AND b.m <= a.m
GROUP BY 1, 2 ORDER BY 1, 2
"""


def cumulative_stars_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Running star totals from each repository's first month to the calendar's end."""
    return g.cumulative_stars(star_facts(spark, folder), fill="forward")


CUMULATIVE_STARS_FORWARD_SQL = f"""
WITH {_MONTHS}
SELECT cal.date_month, counts.starred_repo, CAST(sum(counts.c) AS BIGINT) AS sum_cume
FROM cal JOIN counts ON counts.m <= cal.date_month
GROUP BY 1, 2 ORDER BY 1, 2
"""


def star_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Month floor of the earliest star and month ceiling of the latest, in epoch ms."""
    return g.time_bounds(star_facts(spark, folder))


STAR_TIME_BOUNDS_SQL = """
WITH b AS (
  SELECT min(starred_at AT TIME ZONE 'UTC') AS lo, max(starred_at AT TIME ZONE 'UTC') AS hi FROM star_facts
)
SELECT CAST(epoch_ms(date_trunc('month', lo)) AS BIGINT) AS min_millis,
       CAST(epoch_ms(CASE WHEN hi = date_trunc('month', hi) THEN hi
                          ELSE date_trunc('month', hi) + INTERVAL 1 MONTH END) AS BIGINT) AS max_millis
FROM b
"""


def weekly_date_series(spark: SparkSession, folder: str) -> DataFrame:
    """Instants 7 days apart from the lower to the upper month bound of the star table."""
    return g.weekly_series(star_facts(spark, folder))


WEEKLY_DATE_SERIES_SQL = f"""
WITH b AS ({STAR_TIME_BOUNDS_SQL})
SELECT unnest(generate_series(make_timestamp(min_millis * 1000), make_timestamp(max_millis * 1000),
                              INTERVAL 7 DAY)) AS week_start
FROM b
"""


def monthly_growth_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change in stars per repository, quiet months as zero."""
    return g.monthly_growth(star_facts(spark, folder))


MONTHLY_GROWTH_RATE_SQL = f"""
WITH {_MONTHS},
firsts AS (SELECT starred_repo, min(m) AS first_m FROM counts GROUP BY 1),
grid AS (
  SELECT cal.date_month, firsts.starred_repo, CAST(coalesce(counts.c, 0) AS BIGINT) AS count_monthly
  FROM cal JOIN firsts ON cal.date_month >= firsts.first_m
  LEFT JOIN counts ON counts.starred_repo = firsts.starred_repo AND counts.m = cal.date_month
)
SELECT a.date_month, a.starred_repo, a.count_monthly, p.count_monthly AS prev_count,
       CASE WHEN p.count_monthly IS NULL OR p.count_monthly = 0 THEN NULL
            ELSE (a.count_monthly - p.count_monthly) / p.count_monthly * 100.0 END AS growth_pct
FROM grid a LEFT JOIN grid p
  ON p.starred_repo = a.starred_repo AND p.date_month = a.date_month - INTERVAL 1 MONTH
"""


def repo_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories ranked by stars within each month; ties share a rank."""
    return g.monthly_rank(star_facts(spark, folder))


REPO_MONTHLY_RANK_SQL = f"""
WITH {_MONTHS}
SELECT a.m AS date_month, a.starred_repo, CAST(a.c AS BIGINT) AS count_monthly,
       CAST(1 + (SELECT count(*) FROM counts b WHERE b.m = a.m AND b.c > a.c) AS INTEGER) AS rank
FROM counts a
"""


def monthly_star_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's share of the month's stars."""
    return g.monthly_share(star_facts(spark, folder))


MONTHLY_STAR_SHARE_SQL = f"""
WITH {_MONTHS}
SELECT m AS date_month, starred_repo, CAST(c AS BIGINT) AS stars,
       c / sum(c) OVER (PARTITION BY m) AS share
FROM counts
"""


def weekly_star_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stars per repository per Monday-start UTC week."""
    return g.weekly_counts(star_facts(spark, folder))


WEEKLY_STAR_COUNTS_SQL = """
SELECT CAST(date_trunc('week', starred_at AT TIME ZONE 'UTC') AS DATE) AS week_start, starred_repo,
       CAST(count(*) AS BIGINT) AS stars
FROM star_facts WHERE starred_repo IS NOT NULL GROUP BY 1, 2
"""


def daily_star_counts_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stars per repository, zero-filled between its first and last star."""
    return g.daily_counts_dense(star_facts(spark, folder))


DAILY_STAR_COUNTS_DENSE_SQL = """
WITH d AS (
  SELECT CAST(starred_at AT TIME ZONE 'UTC' AS DATE) AS day, starred_repo, count(*) AS c
  FROM star_facts WHERE starred_repo IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT starred_repo, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
grid AS (
  SELECT starred_repo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT grid.day, grid.starred_repo, CAST(coalesce(d.c, 0) AS BIGINT) AS stars
FROM grid LEFT JOIN d ON d.starred_repo = grid.starred_repo AND d.day = grid.day
"""


def quiet_month_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive months without stars inside each repository's active span."""
    return g.quiet_month_runs(star_facts(spark, folder))


QUIET_MONTH_RUNS_SQL = f"""
WITH {_MONTHS},
nxt AS (
  SELECT starred_repo, m, lead(m) OVER (PARTITION BY starred_repo ORDER BY m) AS nm FROM counts
)
SELECT starred_repo, CAST(m + INTERVAL 1 MONTH AS DATE) AS first_month,
       CAST(nm - INTERVAL 1 MONTH AS DATE) AS last_month,
       CAST(datediff('month', m, nm) - 1 AS INTEGER) AS months
FROM nxt WHERE nm > m + INTERVAL 1 MONTH
"""

MILESTONES = (100, 1_000, 10_000, 100_000)


def star_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """When each repository reached 100, 1,000, 10,000 and 100,000 stars."""
    return g.nth_event_times(star_facts(spark, folder), MILESTONES)


STAR_MILESTONES_SQL = """
WITH r AS (
  SELECT starred_repo, starred_at,
         row_number() OVER (PARTITION BY starred_repo ORDER BY starred_at) AS n
  FROM star_facts WHERE starred_repo IS NOT NULL
)
SELECT starred_repo, CAST(n AS BIGINT) AS milestone, starred_at AS reached_at
FROM r WHERE n IN (100, 1000, 10000, 100000)
"""


def growth_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's history split into phases of steady pace."""
    return phases.growth_phases(star_facts(spark, folder))
