"""Account jobs: login histories, and the erasure of accounts that no longer exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators import accounts as ac
from starlens.operators.persons import persons
from starlens.plans.ingest import _STOPS_SQL
from starlens.session import work_path
from starlens.sources import pages as pg
from starlens.sources.profiles import first_profiles
from starlens.sources.sinks import write_table
from starlens.sources.tables import profile_responses, read_table, star_facts, star_pages, starred_pages


def account_login_history(spark: SparkSession, folder: str) -> DataFrame:
    """The logins each account has used, so that a renamed stargazer is recognised as one person."""
    pages = star_pages(spark, folder)
    # Copies of a page hold the same time, so one fetch time per page is enough.
    times = pages.groupBy(*pg.STAR_LISTING, "page").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    listed = (
        pg.star_page_items(pages)
        .select(*pg.STAR_LISTING, "page", F.col("user.id").alias("account_id"), F.col("user.login").alias("login"))
        .join(times, [*pg.STAR_LISTING, "page"])
        .select("account_id", "login", F.explode(F.array("first", "last")).alias("fetched_at"))
    )
    return ac.login_history(listed.unionByName(ac.profile_sightings(profile_responses(spark, folder))))


ACCOUNT_LOGIN_HISTORY_SQL = f"""
WITH {_STOPS_SQL},
seen AS (
  SELECT CAST(json_extract(json_extract(k.body, '$[' || i || ']'), '$.user.id') AS BIGINT) AS account_id,
         json_extract_string(json_extract(k.body, '$[' || i || ']'), '$.user.login') AS login, fetched_at
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM kept) k
  UNION ALL
  SELECT CAST(json_extract(body, '$.id') AS BIGINT), json_extract_string(body, '$.login'), fetched_at
  FROM profile_responses
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
),
spans AS (
  SELECT account_id, login, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen FROM seen
  WHERE account_id IS NOT NULL AND login IS NOT NULL GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY last_seen DESC, login) = 1 AS current FROM spans
"""


def accounts_of_one_person(spark: SparkSession, folder: str) -> DataFrame:
    """The person each profiled login seems to belong to, so that a contact list holds each person once."""
    return persons(first_profiles(profile_responses(spark, folder)))


def erase_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table without the logins of accounts that no longer exist; every star still counts."""
    deleted = ac.deleted_logins(profile_responses(spark, folder), starred_pages(spark, folder))
    return ac.erase_from_facts(star_facts(spark, folder), deleted)


ERASE_DELETED_ACCOUNTS_SQL = """
WITH answers AS (
  SELECT login, status, fetched_at FROM profile_responses WHERE status IN (200, 404)
  UNION ALL
  SELECT login, status, fetched_at FROM starred_pages WHERE status IN (200, 404)
),
deleted AS (
  SELECT login FROM (
    SELECT login, status, row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC, status DESC) AS n FROM answers
  ) WHERE n = 1 AND status = 404
)
SELECT starred_at, CASE WHEN login IN (SELECT login FROM deleted WHERE login IS NOT NULL) THEN NULL ELSE login END AS login,
       starred_repo, ingested_at
FROM star_facts
"""


def run_erase_deleted_accounts(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write every table of ``folder`` that holds personal data to ``out_path``, without the deleted accounts."""
    responses, starred = profile_responses(spark, folder), starred_pages(spark, folder)
    path = work_path(spark, "deleted-logins")
    ac.deleted_logins(responses, starred).write.parquet(path)
    deleted = spark.read.parquet(path)
    erased = {
        "star_facts": ac.erase_from_facts(star_facts(spark, folder), deleted),
        "star_events": ac.erase_from_events(read_table(spark, folder, "star_events"), deleted),
        "star_pages": ac.erase_from_star_pages(star_pages(spark, folder), deleted),
        "starred_pages": starred.join(deleted, "login", "left_anti").select(*starred.columns),
        "profile_responses": responses.join(deleted, "login", "left_anti").select(*responses.columns),
    }
    for name, table in erased.items():
        write_table(table, f"{out_path}/{name}.parquet")
