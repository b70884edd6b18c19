"""Profile and event jobs: enrichment, contacts, flattening, loading, validation.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame; ``run_*``
functions are the write-side entry points of the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions import drop_line_feeds, seconds_between
from starlens.operators import audience as a
from starlens.operators import events as ev
from starlens.schemas import USER_FIELD_NAMES
from starlens.sources import profiles as pr
from starlens.sources.sinks import write_contacts_csv, write_jsonl, write_table
from starlens.sources.tables import profile_responses, read_events_jsonl, star_events, star_facts, watchlist
from starlens.sources.versions import VersionedTable

# SQL: the first usable profile body per requested login.
_PROFILES_SQL = """
prof AS (
  SELECT login, arg_min(body, attempt) AS body FROM profile_responses
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) GROUP BY login
)"""


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return pr.first_profiles(profile_responses(spark, folder))


def parse_profile_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The user profile dimension: one profile per requested login, from its first success."""
    return pr.profile_table(_profiles(spark, folder))


PARSE_PROFILE_RESPONSES_SQL = f"""
WITH {_PROFILES_SQL}
SELECT login, body->>'$.login' AS profile_login, CAST(body->>'$.id' AS BIGINT) AS id,
       body->>'$.name' AS name, body->>'$.email' AS email, body->>'$.company' AS company,
       body->>'$.blog' AS blog, body->>'$.location' AS location, body->>'$.bio' AS bio,
       body->>'$.twitter_username' AS twitter_username, CAST(body->>'$.hireable' AS BOOLEAN) AS hireable,
       CAST(body->>'$.followers' AS BIGINT) AS followers, CAST(body->>'$.following' AS BIGINT) AS following,
       CAST(body->>'$.public_repos' AS BIGINT) AS public_repos, CAST(body->>'$.public_gists' AS BIGINT) AS public_gists,
       CAST(body->>'$.created_at' AS TIMESTAMPTZ) AS created_at, CAST(body->>'$.updated_at' AS TIMESTAMPTZ) AS updated_at,
       body->>'$.type' AS type
FROM prof
"""


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.enrich_with_profiles(star_events(spark, folder), _profiles(spark, folder))


def enrich_star_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each star event with its user replaced by the fetched profile, when there is one."""
    return ev.enriched_summary(enriched_events(spark, folder))


ENRICH_STAR_EVENTS_SQL = f"""
WITH {_PROFILES_SQL}
SELECT e.starred_at, e.starred_repo,
       CASE WHEN m THEN body->>'$.login' ELSE e."user".login END AS login,
       CASE WHEN m THEN CAST(body->>'$.id' AS BIGINT) ELSE e."user".id END AS user_id,
       CASE WHEN m THEN body->>'$.name' ELSE e."user".name END AS name,
       CASE WHEN m THEN body->>'$.email' ELSE e."user".email END AS email,
       CASE WHEN m THEN body->>'$.company' ELSE e."user".company END AS company,
       CASE WHEN m THEN body->>'$.location' ELSE e."user".location END AS location,
       CASE WHEN m THEN CAST(body->>'$.followers' AS BIGINT) ELSE e."user".followers END AS followers,
       m AS enriched
FROM (SELECT e.*, p.body, (p.login IS NOT NULL AND e."user" IS NOT NULL) AS m
      FROM star_events e LEFT JOIN prof p ON p.login = e."user".login) e
"""


def export_contacts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Contact rows of enriched star events, line feeds removed from text."""
    return ev.contacts(enriched_events(spark, folder))


EXPORT_CONTACTS_CSV_SQL = f"""
WITH {_PROFILES_SQL}
SELECT starred_at,
       replace(CASE WHEN m THEN body->>'$.email' ELSE u.email END, chr(10), '') AS email,
       replace(CASE WHEN m THEN body->>'$.name' ELSE u.name END, chr(10), '') AS name,
       replace(CASE WHEN m THEN body->>'$.login' ELSE u.login END, chr(10), '') AS login,
       CASE WHEN m THEN CAST(body->>'$.id' AS BIGINT) ELSE u.id END AS id,
       replace(CASE WHEN m THEN body->>'$.twitter_username' ELSE u.twitter_username END, chr(10), '') AS twitter_username,
       replace(CASE WHEN m THEN body->>'$.blog' ELSE u.blog END, chr(10), '') AS blog,
       replace(CASE WHEN m THEN body->>'$.location' ELSE u.location END, chr(10), '') AS location
FROM (SELECT e.starred_at, e."user" AS u, p.body, (p.login IS NOT NULL AND e."user" IS NOT NULL) AS m
      FROM star_events e LEFT JOIN prof p ON p.login = e."user".login)
"""


def flatten_other_repos(spark: SparkSession, folder: str) -> DataFrame:
    """One row per star event and repository listed in its other starred repositories."""
    return ev.flatten_summary(ev.flatten_other_repos(star_events(spark, folder)))


FLATTEN_OTHER_REPOS_SQL = """
SELECT starred_at, "user".login AS login, starred_repo, unnest(other_starred_repos) AS other_repo
FROM star_events
"""


def profile_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Wide unnest of star events: one row per other starred repository.

    Columns: starred_at, the 32 profile fields as ``user.<field>``,
    starred_repo and other_repo, all flat scalars (the operator
    ``operators.events.profile_interests`` also keeps the whole ``user``
    struct). A narrow explode followed by projections, so it stays one
    map-only stage over the event table.
    """
    flat = ev.profile_interests(star_events(spark, folder))
    user_cols = [F.col(f"`{c}`") for c in flat.columns if c.startswith("user.")]
    return flat.select("starred_at", *user_cols, "starred_repo", "other_repo")


PROFILE_INTERESTS_SQL = (
    "SELECT starred_at, "
    + ", ".join(f'"user".{f} AS "user.{f}"' for f in USER_FIELD_NAMES)
    + ", starred_repo, unnest(other_starred_repos) AS other_repo FROM star_events"
)


def profile_interest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What else the stargazers of each repository star: listings and distinct users per pair."""
    return ev.interest_counts(star_events(spark, folder))


PROFILE_INTEREST_COUNTS_SQL = """
WITH flat AS (
  SELECT starred_repo, "user".login AS login, unnest(other_starred_repos) AS other_repo FROM star_events
)
SELECT starred_repo, other_repo, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(DISTINCT CASE WHEN login <> '' THEN login END) AS BIGINT) AS users
FROM flat WHERE other_repo IS NOT NULL GROUP BY 1, 2
"""


def load_star_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Flat star facts (starred_at, login, starred_repo) from crawled star events."""
    facts, _ = ev.load_facts(star_events(spark, folder))
    return facts


LOAD_STAR_FACTS_SQL = """
SELECT starred_at, "user".login AS login, starred_repo FROM star_events WHERE starred_at IS NOT NULL
"""


def validate_profile_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Successful profile responses that are unusable or belong to another login spelling."""
    return pr.validation_failures(profile_responses(spark, folder)).select("login", "attempt", "reason")


def profile_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested profile: attempts, outcome and first success."""
    return pr.fetch_audit(profile_responses(spark, folder))


PROFILE_FETCH_AUDIT_SQL = """
SELECT login, CAST(count(*) AS INTEGER) AS attempts,
       CAST(min(attempt) FILTER (WHERE status = 200) AS INTEGER) AS first_ok_attempt,
       CAST(arg_max(status, attempt) AS INTEGER) AS last_status,
       CASE WHEN bool_or(status = 200) THEN 'ok' WHEN bool_or(status = 404) THEN 'not_found' ELSE 'gave_up' END AS outcome
FROM profile_responses GROUP BY login
"""


def upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile table keyed by login after merging every saved response; latest fetch wins."""
    merged = pr.merge_profiles(None, profile_responses(spark, folder))
    return pr.upserted_profile_columns(merged)


UPSERT_PROFILES_SQL = """
WITH latest AS (
  SELECT login, arg_max(body, (fetched_at, attempt)) AS body, max(fetched_at) AS fetched_at
  FROM profile_responses
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) GROUP BY login
)
SELECT login, body->>'$.login' AS profile_login, CAST(body->>'$.id' AS BIGINT) AS id, body->>'$.name' AS name,
       body->>'$.email' AS email, CAST(body->>'$.updated_at' AS TIMESTAMPTZ) AS updated_at, fetched_at
FROM latest
"""


def profile_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's profile history as versions with validity intervals."""
    return pr.profile_versions(profile_responses(spark, folder))


def _event_logins(spark: SparkSession, folder: str) -> DataFrame:
    e = star_events(spark, folder)
    return e.where(F.col("user.login").isNotNull()).select(F.col("user.login").alias("login")).distinct()


def profiles_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Stargazers whose profile is missing, with the reason."""
    responses = profile_responses(spark, folder)
    have = pr.first_profiles(responses).select("login")
    summary = responses.groupBy("login").agg(F.max((F.col("status") == 404).cast("int")).alias("any_404"))
    missing = _event_logins(spark, folder).join(have, "login", "left_anti")
    return missing.join(summary, "login", "left").select(
        "login",
        F.when(F.col("any_404").isNull(), "never_requested")
        .when(F.col("any_404") == 1, "not_found")
        .otherwise("failed")
        .alias("reason"),
    )


PROFILES_TO_REFETCH_SQL = f"""
WITH {_PROFILES_SQL},
logins AS (SELECT DISTINCT "user".login AS login FROM star_events WHERE "user".login IS NOT NULL),
summary AS (SELECT login, bool_or(status = 404) AS any_404 FROM profile_responses GROUP BY login)
SELECT l.login, CASE WHEN s.login IS NULL THEN 'never_requested' WHEN s.any_404 THEN 'not_found' ELSE 'failed' END AS reason
FROM logins l LEFT JOIN summary s USING (login)
WHERE l.login NOT IN (SELECT login FROM prof)
"""


def _profiled_events(spark: SparkSession, folder: str) -> DataFrame:
    """Star events joined to the profile of their user's login (events without one dropped)."""
    e = star_events(spark, folder).select("starred_at", "starred_repo", F.col("user.login").alias("login"))
    return e.join(_profiles(spark, folder), "login")


def stargazer_location_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct profiled stargazers per repository and profile location."""
    p = _profiled_events(spark, folder)
    return p.groupBy("starred_repo", F.col("profile.location").alias("location")).agg(
        F.count_distinct("login").alias("users")
    )


STARGAZER_LOCATION_BREAKDOWN_SQL = f"""
WITH {_PROFILES_SQL}
SELECT e.starred_repo, p.body->>'$.location' AS location, CAST(count(DISTINCT p.login) AS BIGINT) AS users
FROM star_events e JOIN prof p ON p.login = e."user".login GROUP BY 1, 2
"""


def follower_reach_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Followers of each repository's profiled stargazers, and the most followed one."""
    p = _profiled_events(spark, folder).select(
        "starred_repo", "login", F.coalesce(F.col("profile.followers"), F.lit(0)).alias("followers")
    ).distinct()
    return p.groupBy("starred_repo").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("followers").cast("bigint").alias("total_followers"),
        F.min_by("login", F.struct((-F.col("followers")).alias("f"), F.col("login"))).alias("top_login"),
    )


FOLLOWER_REACH_BY_REPO_SQL = f"""
WITH {_PROFILES_SQL},
u AS (
  SELECT DISTINCT e.starred_repo, p.login, coalesce(CAST(p.body->>'$.followers' AS BIGINT), 0) AS followers
  FROM star_events e JOIN prof p ON p.login = e."user".login
)
SELECT starred_repo, CAST(count(*) AS BIGINT) AS users, CAST(sum(followers) AS BIGINT) AS total_followers,
       arg_min(login, (-followers, login)) AS top_login
FROM u GROUP BY 1
"""


def account_age_at_star(spark: SparkSession, folder: str) -> DataFrame:
    """Average age in days of stargazer accounts when they starred, per repository."""
    p = _profiled_events(spark, folder).where(
        F.col("starred_at").isNotNull() & F.col("profile.created_at").isNotNull()
    )
    age = seconds_between("starred_at", "profile.created_at") / 86400.0
    return p.groupBy("starred_repo").agg(F.count(F.lit(1)).alias("events"), F.avg(age).alias("avg_age_days"))


ACCOUNT_AGE_AT_STAR_SQL = f"""
WITH {_PROFILES_SQL}
SELECT e.starred_repo, CAST(count(*) AS BIGINT) AS events,
       avg((epoch_us(e.starred_at) - epoch_us(CAST(p.body->>'$.created_at' AS TIMESTAMPTZ))) / 86400000000.0)
         AS avg_age_days
FROM star_events e JOIN prof p ON p.login = e."user".login
WHERE e.starred_at IS NOT NULL AND p.body->>'$.created_at' IS NOT NULL
GROUP BY 1
"""


def shared_audience_contacts(
    spark: SparkSession, folder: str, repo_a: str = "OrcaStream/orca", repo_b: str = "cobalt-stream/cobalt"
) -> DataFrame:
    """Contact details of the users who starred both of two repositories."""
    shared = a.shared_logins(star_facts(spark, folder), repo_a, repo_b)
    joined = shared.join(_profiles(spark, folder), "login", "left")
    return joined.select(
        "login",
        *[drop_line_feeds(F.col(f"profile.{c}")).alias(c) for c in ("name", "email", "company", "location")],
    )


SHARED_AUDIENCE_CONTACTS_SQL = f"""
WITH {_PROFILES_SQL},
s AS (
  SELECT login FROM star_facts
  WHERE login IS NOT NULL AND login <> '' AND starred_repo IN ('OrcaStream/orca', 'cobalt-stream/cobalt')
  GROUP BY login HAVING count(DISTINCT starred_repo) = 2
)
SELECT s.login, replace(p.body->>'$.name', chr(10), '') AS name, replace(p.body->>'$.email', chr(10), '') AS email,
       replace(p.body->>'$.company', chr(10), '') AS company, replace(p.body->>'$.location', chr(10), '') AS location
FROM s LEFT JOIN prof p USING (login)
"""


def validate_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist entries split into owner and name, flagged when invalid or repeated."""
    return ev.validate_watchlist(watchlist(spark, folder))


VALIDATE_WATCHLIST_SQL = """
SELECT starred_repo,
       CASE WHEN ok THEN split_part(starred_repo, '/', 1) END AS owner,
       CASE WHEN ok THEN split_part(starred_repo, '/', 2) END AS name,
       ok AS valid,
       count(*) OVER (PARTITION BY starred_repo) > 1 AS repeated
FROM (SELECT *, len(string_split(starred_repo, '/')) = 2 AND split_part(starred_repo, '/', 1) <> ''
                AND split_part(starred_repo, '/', 2) <> '' AS ok FROM watchlist)
"""


def watchlist_events(spark: SparkSession, folder: str) -> DataFrame:
    """Star events of repositories on the watchlist (invalid entries skipped)."""
    kept = ev.restrict_to_watchlist(star_events(spark, folder), watchlist(spark, folder))
    return ev.to_facts(kept)


WATCHLIST_EVENTS_SQL = """
SELECT starred_at, "user".login AS login, starred_repo FROM star_events
WHERE starred_repo IN (
  SELECT starred_repo FROM watchlist
  WHERE len(string_split(starred_repo, '/')) = 2 AND split_part(starred_repo, '/', 1) <> ''
    AND split_part(starred_repo, '/', 2) <> ''
)
"""


def run_enrichment(spark: SparkSession, events_path: str, responses_path: str, out_path: str) -> None:
    """Enrich JSON-lines star events with profiles; write events as JSON lines and the profiles table.

    Events are read with the explicit 32-field user schema; other columns
    (such as other_starred_repos) are carried unchanged.
    """
    events = read_events_jsonl(spark, events_path)
    profiles = pr.first_profiles(spark.read.parquet(responses_path))
    write_table(profiles, f"{out_path}/profiles")
    write_jsonl(ev.enrich_with_profiles(events, profiles).drop("enriched"), f"{out_path}/events")


def run_contacts_export(spark: SparkSession, events_path: str, responses_path: str, out_path: str) -> None:
    """Enrich events and write the quoted CSV contact list."""
    events = read_events_jsonl(spark, events_path)
    profiles = pr.first_profiles(spark.read.parquet(responses_path))
    write_contacts_csv(ev.contacts(ev.enrich_with_profiles(events, profiles)), out_path)


def run_load_facts(spark: SparkSession, events_path: str, out_path: str) -> int:
    """Load JSON-lines star events into the fact table.

    Rows without starred_at are set aside in ``<out>/quarantine``; returns how many there are.
    """
    events = read_events_jsonl(spark, events_path)
    facts, set_aside = ev.load_facts(events)
    write_table(facts, f"{out_path}/star_facts")
    write_jsonl(set_aside, f"{out_path}/quarantine")
    return set_aside.count()


def run_watchlist_events(spark: SparkSession, events_path: str, watchlist_path: str, out_path: str) -> None:
    """Write the facts of watched repositories, and the watchlist entries skipped as invalid."""
    entries = spark.read.parquet(watchlist_path)
    write_table(ev.to_facts(ev.restrict_to_watchlist(read_events_jsonl(spark, events_path), entries)), f"{out_path}/events")
    write_table(ev.validate_watchlist(entries).where("not valid").select("starred_repo"), f"{out_path}/invalid_entries")


def run_parse_profiles(spark: SparkSession, responses_path: str, out_path: str) -> None:
    """Write the profile table (login, 32-field profile struct) built from saved responses."""
    write_table(pr.first_profiles(spark.read.parquet(responses_path)), out_path)


def run_validate_profiles(spark: SparkSession, responses_path: str, out_path: str) -> None:
    """Write the failing status-200 responses, with reason and body, to a quarantine table."""
    write_table(pr.validation_failures(spark.read.parquet(responses_path)), out_path)


def run_flatten_other_repos(spark: SparkSession, events_path: str, out_path: str) -> None:
    """Write one JSON line per event and other starred repository, every other field unchanged."""
    write_jsonl(ev.flatten_other_repos(read_events_jsonl(spark, events_path)), out_path)


def run_upsert_profiles(spark: SparkSession, responses_path: str, table_root: str) -> DataFrame:
    """Merge saved responses into the profile table at ``table_root`` and commit a new version.

    New logins are inserted and older versions replaced by later usable
    responses; merging the same responses again yields the same table.
    Returns the committed table.
    """
    table = VersionedTable(spark, table_root)
    merged = pr.merge_profiles(table.current(), spark.read.parquet(responses_path))
    path = table.commit(merged)
    return spark.read.parquet(path)
