"""Jobs that go from saved responses to a finished table in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions import month_start, valid_login
from starlens.operators import events as ev
from starlens.operators import growth as g
from starlens.operators.cooccurrence import shared_users
from starlens.plans.ingest import _STOPS_SQL
from starlens.session import use_utc, work_path
from starlens.sources import pages as pg
from starlens.sources import profiles as pr
from starlens.sources.sinks import write_table
from starlens.sources.tables import profile_responses, star_facts, star_pages, starred_pages, watchlist


def enriched_stars(pages: DataFrame, responses: DataFrame, starred: DataFrame) -> DataFrame:
    """Every listed star with its user's profile and everything else that user starred.

    The list is looked up by the login in the page, before the profile replaces
    the user, since a profile may spell the login otherwise.
    """
    stars = ev.attach_other_repos(pg.star_page_items(pages), pg.starred_lists(starred))
    return ev.enrich_with_profiles(stars, pr.first_profiles(responses)).drop("owner", "repo")


def build_enriched_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched stargazer table built from the saved responses in ``folder``, with the main profile fields."""
    stars = enriched_stars(star_pages(spark, folder), profile_responses(spark, folder), starred_pages(spark, folder))
    fields = [F.col(f"user.{c}").alias(c) for c in ("name", "email", "company", "location", "followers")]
    return stars.select(
        "crawl_id", "starred_repo", "page", "item_index", "starred_at", "user.login", F.col("user.id").alias("user_id"),
        *fields, "enriched", "other_starred_repos",
    )


BUILD_ENRICHED_STARGAZERS_SQL = f"""
WITH {_STOPS_SQL},
stars AS (
  SELECT crawl_id, owner || '/' || repo AS starred_repo, page, CAST(i AS INTEGER) AS item_index,
         CAST(json_extract_string(item, '$.starred_at') AS TIMESTAMPTZ) AS starred_at,
         json_extract(item, '$.user') AS own, json_extract_string(item, '$.user.login') AS item_login
  FROM items
),
prof AS (
  SELECT login AS requested, arg_min(body, attempt) AS body FROM profile_responses
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) GROUP BY 1
),
list_stops AS (
  SELECT login, min(CASE WHEN status = 422 OR (status = 200 AND json_valid(body)
                               AND json_array_length(CASE WHEN json_valid(body) THEN body END) = 0
                               AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY') THEN page END) AS stop_page
  FROM starred_pages GROUP BY 1
),
list_pages AS (
  SELECT login, page, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
  FROM starred_pages JOIN list_stops USING (login)
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
    AND (stop_page IS NULL OR page < stop_page)
),
lists AS (
  SELECT login AS starrer, list(json_extract_string(body, '$[' || i || '].full_name') ORDER BY page, i) AS repos
  FROM list_pages GROUP BY 1
)
SELECT crawl_id, starred_repo, page, item_index, starred_at, u->>'$.login' AS login, CAST(u->'$.id' AS BIGINT) AS user_id,
       u->>'$.name' AS name, u->>'$.email' AS email, u->>'$.company' AS company, u->>'$.location' AS location,
       CAST(u->'$.followers' AS BIGINT) AS followers, enriched, other_starred_repos
FROM (SELECT stars.*, CAST(coalesce(body, own) AS JSON) AS u, requested IS NOT NULL AS enriched,
             coalesce(repos, []) AS other_starred_repos
      FROM stars LEFT JOIN prof ON requested = item_login LEFT JOIN lists ON starrer = item_login)
"""


def run_build_enriched_stargazers(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the enriched stargazers with the whole user, and the unreadable pages to a quarantine table."""
    pages = star_pages(spark, folder)
    write_table(enriched_stars(pages, profile_responses(spark, folder), starred_pages(spark, folder)), f"{out_path}/stargazers")
    write_table(pg.quarantined_pages(pages), f"{out_path}/quarantine")


def new_stars(pages: DataFrame, facts: DataFrame) -> DataFrame:
    """The distinct crawled stars (starred_at, login, starred_repo) that ``facts`` does not hold yet."""
    columns = ["starred_at", "login", "starred_repo"]
    crawled = pg.ingest_star_pages(pages).where("starred_at IS NOT NULL").select(*columns)
    return crawled.subtract(facts.select(*columns))


def refresh_growth_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The dense monthly running totals over the fact table and the newly crawled stars."""
    facts = star_facts(spark, folder)
    path = work_path(spark, "new-stars")
    new_stars(star_pages(spark, folder), facts).write.parquet(path)
    return g.cumulative_stars(facts.select("starred_at", "login", "starred_repo").unionByName(spark.read.parquet(path)))


REFRESH_GROWTH_CURVES_SQL = f"""
WITH {_STOPS_SQL},
refreshed AS (
  SELECT starred_at, starred_repo FROM star_facts
  UNION ALL
  SELECT starred_at, starred_repo FROM (
    SELECT CAST(json_extract_string(item, '$.starred_at') AS TIMESTAMPTZ) AS starred_at,
           json_extract_string(item, '$.user.login') AS login, owner || '/' || repo AS starred_repo
    FROM items WHERE json_extract_string(item, '$.starred_at') IS NOT NULL
    EXCEPT SELECT starred_at, login, starred_repo FROM star_facts
  )
),
monthly AS (
  SELECT CAST(date_trunc('month', starred_at AT TIME ZONE 'UTC') AS DATE) AS m, starred_repo, count(*) AS n
  FROM refreshed GROUP BY 1, 2
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS date_month FROM monthly
),
repos AS (SELECT DISTINCT starred_repo FROM monthly WHERE starred_repo IS NOT NULL)
SELECT date_month, r.starred_repo, CAST(sum(n) AS BIGINT) AS sum_cume
FROM calendar CROSS JOIN repos r LEFT JOIN monthly ON monthly.starred_repo = r.starred_repo AND m <= date_month
GROUP BY 1, 2
"""


def run_refresh_growth_curves(spark: SparkSession, pages_path: str, facts_path: str, out_path: str) -> None:
    """Append newly crawled stars to the fact table, and write the restated growth curves and the unreadable pages.

    A second run finds no new star and appends nothing.
    """
    use_utc(spark)
    pages, facts = spark.read.parquet(pages_path), spark.read.parquet(facts_path)
    path = work_path(spark, "new-stars")
    new_stars(pages, facts).withColumn("ingested_at", F.current_timestamp()).write.parquet(path)
    write_table(spark.read.parquet(path).select(*facts.columns), facts_path, mode="append")
    write_table(g.cumulative_stars(spark.read.parquet(facts_path)), f"{out_path}/growth")
    write_table(pg.quarantined_pages(pages), f"{out_path}/quarantine")


def compare_repos(watched: DataFrame, stars: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per watched repository: its stargazers, peak month, nearest rival, loyal users and reachable contacts.

    ``watched`` holds distinct names, ``stars`` one row (starred_repo, login,
    first_at) per stargazer of these, ``profiles`` one row (login, profile) per
    account. A stargazer without a star time counts everywhere but in the
    times and the peak. Ties go to the earliest month and to the smallest name.
    """
    sizes = stars.groupBy("starred_repo").agg(F.count(F.lit(1)).alias("stargazers"), F.min("first_at").alias("first_starred_at"))
    months = stars.where("first_at IS NOT NULL").groupBy("starred_repo", month_start("first_at").alias("month")).count()
    peaks = months.groupBy("starred_repo").agg(F.min(F.struct(-F.col("count"), "month"))["month"].alias("peak_month"))
    pairs = shared_users(stars.select("login", "starred_repo")).select(
        F.explode(F.array(F.struct("item_a", "item_b"), F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b")))).alias("p"), "n"
    )
    rivals = pairs.groupBy(F.col("p.item_a").alias("starred_repo")).agg(
        F.min(F.struct((-F.col("n")).alias("less"), F.col("p.item_b").alias("repo"))).alias("r")
    )
    rivals = rivals.select("starred_repo", F.col("r.repo").alias("closest_repo"), (-F.col("r.less")).alias("shared"))
    loyal = stars.groupBy("login").agg(F.count(F.lit(1)).alias("repos"), F.min("starred_repo").alias("starred_repo"))
    loyal = loyal.where("repos = 1").groupBy("starred_repo").agg(F.count(F.lit(1)).alias("exclusive"))
    reachable = profiles.where("profile.email <> ''").select("login")
    contacts = stars.join(reachable, "login", "left_semi").groupBy("starred_repo").agg(F.count(F.lit(1)).alias("contacts"))
    report = watched
    for part in (sizes, peaks, rivals, loyal, contacts):
        report = report.join(part, "starred_repo", "left")
    return report.na.fill(0, ["stargazers", "shared", "exclusive", "contacts"]).select(
        "starred_repo", "stargazers", "first_starred_at", "peak_month", "closest_repo", "shared", "exclusive", "contacts"
    )


def _watched_report(spark: SparkSession, entries: DataFrame, pages: DataFrame, responses: DataFrame) -> DataFrame:
    watched = ev.validate_watchlist(entries).where("valid").select("starred_repo").distinct()
    listed = ev.restrict_to_watchlist(pg.ingest_star_pages(pages), entries).where(valid_login())
    path = work_path(spark, "watched-stars")
    listed.groupBy("starred_repo", "login").agg(F.min("starred_at").alias("first_at")).write.parquet(path)
    return compare_repos(watched, spark.read.parquet(path), pr.first_profiles(responses))


def ecosystem_report(spark: SparkSession, folder: str) -> DataFrame:
    """All watched repositories compared, from the saved responses in ``folder``."""
    return _watched_report(spark, watchlist(spark, folder), star_pages(spark, folder), profile_responses(spark, folder))


ECOSYSTEM_REPORT_SQL = f"""
WITH {_STOPS_SQL},
watched AS (
  SELECT DISTINCT starred_repo FROM watchlist
  WHERE len(string_split(starred_repo, '/')) = 2 AND split_part(starred_repo, '/', 1) <> ''
    AND split_part(starred_repo, '/', 2) <> ''
),
stars AS (
  SELECT starred_repo, login, min(starred_at) AS first_at
  FROM (SELECT owner || '/' || repo AS starred_repo, json_extract_string(item, '$.user.login') AS login,
               CAST(json_extract_string(item, '$.starred_at') AS TIMESTAMPTZ) AS starred_at FROM items)
  WHERE login <> '' AND starred_repo IN (FROM watched) GROUP BY 1, 2
),
peaks AS (
  SELECT starred_repo, month FROM (
    SELECT starred_repo, CAST(date_trunc('month', first_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n
    FROM stars WHERE first_at IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY starred_repo ORDER BY n DESC, month) = 1
),
rivals AS (
  SELECT a.starred_repo, b.starred_repo AS rival, count(*) AS n
  FROM stars a JOIN stars b ON a.login = b.login AND a.starred_repo <> b.starred_repo GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY a.starred_repo ORDER BY n DESC, rival) = 1
),
reachable AS (
  SELECT login FROM (
    SELECT login, arg_min(body, attempt) AS body FROM profile_responses
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) GROUP BY 1)
  WHERE json_extract_string(body, '$.email') <> ''
)
SELECT starred_repo, count(login) AS stargazers, min(first_at) AS first_starred_at, any_value(month) AS peak_month,
       any_value(rival) AS closest_repo, coalesce(any_value(n), 0) AS shared,
       count(login) FILTER (login NOT IN (SELECT login FROM stars GROUP BY 1 HAVING count(*) > 1)) AS exclusive,
       count(login) FILTER (login IN (FROM reachable)) AS contacts
FROM watched LEFT JOIN stars USING (starred_repo) LEFT JOIN peaks USING (starred_repo) LEFT JOIN rivals USING (starred_repo)
GROUP BY 1
"""


def run_ecosystem_report(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the report, the invalid watchlist entries and the unreadable pages as tables below ``out_path``."""
    use_utc(spark)
    entries, pages = watchlist(spark, folder), star_pages(spark, folder)
    write_table(_watched_report(spark, entries, pages, profile_responses(spark, folder)), f"{out_path}/report")
    write_table(ev.validate_watchlist(entries).where("NOT valid"), f"{out_path}/invalid_entries")
    write_table(pg.quarantined_pages(pages), f"{out_path}/quarantine")
