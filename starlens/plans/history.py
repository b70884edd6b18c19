"""Jobs over the snapshots of accounts: stargazers as they were, and how long stars last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators import history as h
from starlens.sources.sinks import write_table
from starlens.sources.tables import account_snapshots, star_events


def build_stargazer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every star with the profile valid at that moment and the starred list taken nearest to it."""
    events = star_events(spark, folder).select("starred_at", F.col("user.login").alias("login"), "starred_repo")
    found = h.as_they_were(events, account_snapshots(spark, folder))
    return found.select(
        "starred_at",
        "login",
        "starred_repo",
        "profile_at",
        "profile.name",
        "profile.company",
        "profile.location",
        "profile.followers",
        "list_at",
        F.coalesce("starred_repos", F.array().cast("array<string>")).alias("other_starred_repos"),
    )


BUILD_STARGAZER_HISTORY_SQL = """
WITH s AS (
  SELECT login, taken_at, any_value(profile) AS profile, any_value(starred_repos) AS starred_repos
  FROM account_snapshots GROUP BY 1, 2
),
e AS (SELECT starred_at, "user".login AS login, starred_repo, row_number() OVER () AS row FROM star_events),
p AS (
  SELECT e.*, p.taken_at AS profile_at, p.profile
  FROM e ASOF LEFT JOIN (SELECT * FROM s WHERE profile IS NOT NULL) p ON e.login = p.login AND e.starred_at >= p.taken_at
),
near AS (
  SELECT row, l.taken_at, l.starred_repos,
         row_number() OVER (PARTITION BY row ORDER BY abs(epoch_us(l.taken_at) - epoch_us(starred_at)), l.taken_at) AS place
  FROM e JOIN s l ON e.login = l.login AND l.starred_repos IS NOT NULL AND e.starred_at IS NOT NULL
)
SELECT starred_at, login, starred_repo, profile_at, profile.name, profile.company, profile.location, profile.followers,
       near.taken_at AS list_at, coalesce(near.starred_repos, []) AS other_starred_repos
FROM p LEFT JOIN near ON near.row = p.row AND near.place = 1
"""


def run_build_stargazer_history(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the stargazer history as a table."""
    write_table(build_stargazer_history(spark, folder), out_path)


def star_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, the share of stars that last beyond each age."""
    return h.survival(h.removed_stars(account_snapshots(spark, folder)))


STAR_LIFETIMES_SQL = """
WITH s AS (
  SELECT login, taken_at, any_value(starred_repos) AS repos FROM account_snapshots WHERE starred_repos IS NOT NULL GROUP BY 1, 2
),
n AS (
  SELECT *, lag(repos) OVER w AS before, lead(repos) OVER w AS after, max(taken_at) OVER (PARTITION BY login) AS last_at,
         lead(taken_at) OVER w AS next_at
  FROM s WINDOW w AS (PARTITION BY login ORDER BY taken_at)
),
starts AS (
  SELECT login, taken_at AS start_at, repo FROM (SELECT *, unnest(list_distinct(repos)) AS repo FROM n WHERE before IS NOT NULL)
  WHERE repo IS NOT NULL AND NOT list_contains(before, repo)
),
ends AS (
  SELECT login, next_at AS end_at, repo FROM (SELECT *, unnest(list_distinct(repos)) AS repo FROM n WHERE after IS NOT NULL)
  WHERE repo IS NOT NULL AND NOT list_contains(after, repo)
),
spells AS (
  SELECT s.repo, s.login, s.start_at, min(e.end_at) AS end_at
  FROM starts s LEFT JOIN ends e ON e.login = s.login AND e.repo = s.repo AND e.end_at > s.start_at GROUP BY 1, 2, 3
),
ages AS (
  SELECT repo, end_at IS NOT NULL AS removed,
         CAST((epoch_us(coalesce(end_at, last_at)) - epoch_us(start_at)) // 86400000000 AS INTEGER) AS age
  FROM spells JOIN (SELECT login, max(taken_at) AS last_at FROM s GROUP BY 1) USING (login)
),
risk AS (
  SELECT repo, age, (SELECT count(*) FROM ages b WHERE b.repo = a.repo AND b.age >= a.age) AS at_risk, count(*) AS removed
  FROM ages a WHERE removed GROUP BY 1, 2
)
SELECT repo AS starred_repo, age AS age_days, at_risk, removed,
       product(1 - removed / at_risk) OVER (PARTITION BY repo ORDER BY age) AS survival
FROM risk
"""
