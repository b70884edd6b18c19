"""Ingestion jobs: saved API pages to star events, audits and quarantine.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame over the
saved-response tables in ``folder``; ``run_*`` functions perform the writes
of a full ingestion run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators import events as ev
from starlens.operators.crawls import crawl_states, merge_crawls, merged_table
from starlens.sources import pages as pg
from starlens.sources.sinks import write_jsonl, write_table
from starlens.sources.tables import read_events_jsonl, star_events, star_pages, starred_pages
from starlens.sources.versions import VersionedTable


def ingest_star_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per star listed by a kept stargazer page, per crawl, honouring stop pages."""
    return pg.ingest_star_pages(star_pages(spark, folder))


# The stop page per listing, then every element of each kept page with its index.
_STOPS_SQL = """
stops AS (
  SELECT crawl_id, owner, repo,
         min(CASE WHEN status = 422
                    OR (status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
                        AND json_array_length(CASE WHEN json_valid(body) THEN body END) = 0) THEN page END) AS stop_page
  FROM star_pages GROUP BY 1, 2, 3
),
kept AS (
  SELECT p.* FROM star_pages p JOIN stops USING (crawl_id, owner, repo)
  WHERE p.status = 200 AND (CASE WHEN json_valid(p.body) THEN json_type(p.body) = 'ARRAY' ELSE false END)
    AND (stop_page IS NULL OR p.page < stop_page)
),
items AS (
  SELECT crawl_id, owner, repo, page, i, json_extract(body, '$[' || i || ']') AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM kept)
)"""

INGEST_STAR_PAGES_SQL = f"""
WITH {_STOPS_SQL}
SELECT crawl_id, owner || '/' || repo AS starred_repo, page, CAST(i AS INTEGER) AS item_index,
       CAST(json_extract_string(item, '$.starred_at') AS TIMESTAMPTZ) AS starred_at,
       json_extract_string(item, '$.user.login') AS login,
       CAST(json_extract(item, '$.user.id') AS BIGINT) AS user_id
FROM items
"""


def quarantine_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved 200 stargazer pages whose body is not a valid JSON array."""
    return pg.quarantined_pages(star_pages(spark, folder)).select(
        "crawl_id", "owner", "repo", "page", "fetched_at", "body_chars"
    )


QUARANTINE_BAD_PAGES_SQL = """
SELECT crawl_id, owner, repo, page, fetched_at, CAST(length(body) AS INTEGER) AS body_chars
FROM star_pages
WHERE status = 200 AND NOT ((CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END))
"""


def crawl_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl and repository: every saved page accounted for, and the stars kept."""
    return pg.page_audit(star_pages(spark, folder))


CRAWL_PAGE_AUDIT_SQL = """
WITH s AS (
  SELECT crawl_id, owner, repo, page, status,
         status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END) AS valid_array,
         CASE WHEN status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
              THEN json_array_length(body) END AS n
  FROM star_pages
),
st AS (
  SELECT crawl_id, owner, repo,
         arg_min(page, page) FILTER (WHERE status = 422 OR (valid_array AND n = 0)) AS stop_page,
         arg_min(status, page) FILTER (WHERE status = 422 OR (valid_array AND n = 0)) AS stop_status
  FROM s GROUP BY 1, 2, 3
)
SELECT crawl_id, owner, repo, CAST(count(*) AS INTEGER) AS pages,
       any_value(stop_page) AS stop_page, any_value(stop_status) AS stop_status,
       CAST(count(*) FILTER (WHERE (stop_page IS NULL OR page < stop_page) AND valid_array) AS INTEGER) AS ok_pages,
       CAST(count(*) FILTER (WHERE (stop_page IS NULL OR page < stop_page) AND status <> 200) AS INTEGER) AS failed_pages,
       CAST(count(*) FILTER (WHERE (stop_page IS NULL OR page < stop_page) AND status = 200 AND NOT valid_array) AS INTEGER)
         AS quarantined_pages,
       CAST(count(*) FILTER (WHERE stop_page IS NOT NULL AND page > stop_page) AS INTEGER) AS ignored_pages,
       CAST(coalesce(sum(n) FILTER (WHERE (stop_page IS NULL OR page < stop_page) AND valid_array), 0) AS BIGINT)
         AS items_kept
FROM s JOIN st USING (crawl_id, owner, repo)
GROUP BY 1, 2, 3
"""


def combine_event_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled star events from the event file and from saved pages, in one table."""
    from_file = ev.to_facts(star_events(spark, folder)).withColumn("source", F.lit("events"))
    from_pages = (
        pg.ingest_star_pages(star_pages(spark, folder))
        .select("starred_at", "login", "starred_repo")
        .withColumn("source", F.lit("pages"))
    )
    return ev.union_sources(from_file, from_pages)


COMBINE_EVENT_SOURCES_SQL = f"""
WITH {_STOPS_SQL}
SELECT starred_at, "user".login AS login, starred_repo, 'events' AS source FROM star_events
UNION ALL
SELECT CAST(json_extract_string(item, '$.starred_at') AS TIMESTAMPTZ), json_extract_string(item, '$.user.login'),
       owner || '/' || repo, 'pages'
FROM items
"""


def upsert_star_facts_from_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Current stargazers per repository, merged crawl by crawl in crawl order."""
    pages = star_pages(spark, folder)
    return merge_crawls(None, pg.ingest_star_pages(pages), crawl_states(pages))


UPSERT_STAR_FACTS_FROM_CRAWLS_SQL = f"""
WITH {_STOPS_SQL},
stars AS (
  SELECT crawl_id, owner || '/' || repo AS starred_repo, json_extract_string(item, '$.user.login') AS login,
         CAST(json_extract_string(item, '$.starred_at') AS TIMESTAMPTZ) AS starred_at
  FROM items
),
latest AS (SELECT owner || '/' || repo AS starred_repo, max(crawl_id) AS last_crawl FROM star_pages GROUP BY 1),
pairs AS (
  SELECT starred_repo, login, min(crawl_id) AS first_crawl_id, max(crawl_id) AS last_crawl_id
  FROM stars WHERE login IS NOT NULL GROUP BY 1, 2
)
SELECT p.starred_repo, p.login,
       (SELECT min(s.starred_at) FROM stars s
        WHERE s.starred_repo = p.starred_repo AND s.login = p.login AND s.crawl_id = p.last_crawl_id) AS starred_at,
       p.first_crawl_id, p.last_crawl_id, p.last_crawl_id = l.last_crawl AS current
FROM pairs p JOIN latest l USING (starred_repo)
"""


def attach_other_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Each star event with the full list of repositories its user starred."""
    attached = attached_events(spark, folder)
    return attached.select("starred_at", F.col("user.login").alias("login"), "starred_repo", "other_starred_repos")


def attached_events(spark: SparkSession, folder: str) -> DataFrame:
    lists = pg.starred_lists(starred_pages(spark, folder))
    return ev.attach_other_repos(star_events(spark, folder), lists)


ATTACH_OTHER_REPOS_SQL = """
WITH stops AS (
  SELECT login,
         min(CASE WHEN status = 422
                    OR (status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
                        AND json_array_length(CASE WHEN json_valid(body) THEN body END) = 0) THEN page END) AS stop_page
  FROM starred_pages GROUP BY 1
),
kept AS (
  SELECT p.* FROM starred_pages p JOIN stops USING (login)
  WHERE p.status = 200 AND (CASE WHEN json_valid(p.body) THEN json_type(p.body) = 'ARRAY' ELSE false END)
    AND (stop_page IS NULL OR p.page < stop_page)
),
items AS (
  SELECT login, page, i, json_extract_string(body, '$[' || i || '].full_name') AS full_name
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM kept)
),
lists AS (SELECT login, list(full_name ORDER BY page, i) AS repos FROM items GROUP BY 1)
SELECT e.starred_at, e."user".login AS login, e.starred_repo,
       coalesce(l.repos, CAST([] AS VARCHAR[])) AS other_starred_repos
FROM star_events e LEFT JOIN lists l ON l.login = e."user".login
"""


def plan_starred_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """The starred-list URL to request for each stargazer whose starred pages are not saved yet."""
    return ev.starred_fetch_plan(star_events(spark, folder), starred_pages(spark, folder))


PLAN_STARRED_FETCHES_SQL = """
SELECT login, regexp_replace(min(url), '\\{/[^}]*\\}', '', 'g') AS url
FROM (SELECT "user".login AS login, "user".starred_url AS url FROM star_events WHERE "user".login IS NOT NULL)
WHERE login NOT IN (SELECT login FROM starred_pages)
GROUP BY 1
"""


def run_star_page_ingestion(spark: SparkSession, pages_path: str, out_path: str) -> None:
    """Batch ingestion: write the star events table and quarantine unreadable pages.

    Writes ``<out>/events`` (starred_at, user, starred_repo, crawl_id, page,
    item_index) and ``<out>/quarantine`` (the bad 200 pages, bodies included).
    """
    pages = spark.read.parquet(pages_path)
    items = pg.star_page_items(pages).select(
        "starred_at", "user", "starred_repo", "crawl_id", "page", "item_index"
    )
    write_table(items, f"{out_path}/events")
    write_table(pg.quarantined_pages(pages), f"{out_path}/quarantine")


def run_attach_other_repos(spark: SparkSession, events_path: str, starred_pages_path: str, out_path: str) -> None:
    """Write JSON-lines star events with other_starred_repos replaced by each user's starred list."""
    lists = pg.starred_lists(spark.read.parquet(starred_pages_path))
    write_jsonl(ev.attach_other_repos(read_events_jsonl(spark, events_path), lists), out_path)


def run_merge_crawls(spark: SparkSession, pages_path: str, table_root: str) -> DataFrame:
    """Merge the crawls in saved stargazer pages into the current-stargazers table.

    Inserts new (repository, login) pairs, moves seen ones forward and marks
    pairs a repository's latest crawl no longer lists as not current. Every
    field is a min or max over crawls, so applying a crawl twice changes
    nothing. Commits a new version at ``table_root`` and returns it.
    """
    pages = spark.read.parquet(pages_path)
    table = VersionedTable(spark, table_root)
    merged = merged_table(table.current(), pg.ingest_star_pages(pages), crawl_states(pages))
    path = table.commit(merged)
    return spark.read.parquet(path)
