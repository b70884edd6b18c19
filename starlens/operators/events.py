"""Operators on nested star events: enrichment, flattening, contacts, loading.

Row-preserving operators (enrich, attach, flatten, contacts) work on batch
and streaming DataFrames alike: their only join is with a static profile or
list table, which Structured Streaming runs as a stream-static join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions import drop_line_feeds, strip_url_templates
from starlens.schemas import CONTACT_COLUMNS


def _require_user(events: DataFrame) -> None:
    # Without a ``user`` column, col("user") would resolve to the current_user() function.
    if "user" not in events.columns:
        raise ValueError("star events need a 'user' struct column")


def enrich_with_profiles(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replace each event's whole ``user`` with the stargazer's profile when one exists.

    ``profiles`` is (login, profile) with one row per login, so the left join
    never adds rows. Fields are not merged: a field the profile lacks becomes
    NULL. Adds ``enriched``. Every other column is carried unchanged.
    """
    _require_user(events)
    p = profiles.select(F.col("login").alias("_profile_login"), F.col("profile").alias("_profile"))
    joined = events.join(p, F.col("user.login") == F.col("_profile_login"), "left")
    matched = F.col("_profile_login").isNotNull() & F.col("user").isNotNull()
    cols = [F.when(matched, F.col("_profile")).otherwise(F.col("user")).alias("user") if c == "user" else F.col(c) for c in events.columns]
    return joined.select(*cols, matched.alias("enriched"))


def enriched_summary(enriched: DataFrame) -> DataFrame:
    """Flat view of enriched events: the event and the main fields of its user."""
    return enriched.select(
        "starred_at",
        "starred_repo",
        F.col("user.login").alias("login"),
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("name"),
        F.col("user.email").alias("email"),
        F.col("user.company").alias("company"),
        F.col("user.location").alias("location"),
        F.col("user.followers").alias("followers"),
        "enriched",
    )


def contacts(events: DataFrame) -> DataFrame:
    """Contact rows: starred_at and the user's email, name, login, id, twitter, blog, location.

    Line feeds are deleted from every string; no deduplication and no
    repository column. A NULL user gives NULL user columns.
    """
    _require_user(events)
    out = [F.col("starred_at")]
    user_type = events.schema["user"].dataType
    names = set(user_type.fieldNames()) if isinstance(user_type, T.StructType) else set()
    for c in CONTACT_COLUMNS[1:]:
        if c in names:
            v = F.col(f"user.{c}")
            if isinstance(user_type[c].dataType, T.StringType):
                v = drop_line_feeds(v)
        else:
            v = F.lit(None).cast(T.LongType() if c == "id" else T.StringType())
        out.append(v.alias(c))
    return events.select(*out)


def flatten_other_repos(events: DataFrame, array_col: str = "other_starred_repos") -> DataFrame:
    """One copy of the event per element of its array, as ``other_repo``; the array is dropped.

    A NULL or empty array gives no row; duplicates and the event's own
    repository are kept.
    """
    return events.withColumn("other_repo", F.explode(array_col)).drop(array_col)


def flatten_summary(flat: DataFrame) -> DataFrame:
    return flat.select("starred_at", F.col("user.login").alias("login"), "starred_repo", "other_repo")


def flatten_user(events: DataFrame) -> DataFrame:
    """The 32 user fields as columns literally named ``user.<field>``, beside ``user``."""
    _require_user(events)
    fields = events.schema["user"].dataType.fieldNames()
    user_cols = [F.col(f"user.{f}").alias(f"user.{f}") for f in fields]
    rest = [F.col(c) for c in events.columns if c != "user"]
    return events.select(*rest[:1], *user_cols, F.col("user"), *rest[1:])


def profile_interests(events: DataFrame) -> DataFrame:
    """Wide unnest: one row per other starred repository, with the user flattened."""
    flat = flatten_other_repos(events)
    return flatten_user(flat)


def interest_counts(events: DataFrame) -> DataFrame:
    """Per (starred_repo, other_repo): listings (flattened rows) and distinct listing users.

    Rows come from the flattened ``other_starred_repos`` arrays; NULL elements
    are left out, repeats and the event's own repository are kept. ``users``
    counts distinct non-empty logins. Both counts are partial aggregates per
    task, so a heavy user or repository never gathers its rows in one task.
    """
    _require_user(events)
    flat = flatten_other_repos(events).where(F.col("other_repo").isNotNull())
    login = F.col("user.login")
    return flat.groupBy("starred_repo", "other_repo").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(F.when(login.isNotNull() & (login != ""), login)).alias("users"),
    )


def attach_other_repos(events: DataFrame, lists: DataFrame) -> DataFrame:
    """Give each event the full list of repositories its user starred.

    ``lists`` is (login, repos) with one row per login. The previous array is
    replaced; a user without a list (or a NULL user) gets an empty array.
    """
    _require_user(events)
    l = lists.select(F.col("login").alias("_list_login"), F.col("repos").alias("_repos"))
    joined = events.join(l, F.col("user.login") == F.col("_list_login"), "left")
    repos = F.coalesce(F.col("_repos"), F.array().cast("array<string>")).alias("other_starred_repos")
    cols = [F.col(c) for c in events.columns if c != "other_starred_repos"]
    return joined.select(*cols, repos)


def to_facts(events: DataFrame) -> DataFrame:
    """Nested events to flat facts (starred_at, login, starred_repo); NULL user gives NULL login."""
    _require_user(events)
    return events.select("starred_at", F.col("user.login").alias("login"), "starred_repo")


def load_facts(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into loadable facts and the rows set aside for lacking ``starred_at``."""
    loadable = events.where(F.col("starred_at").isNotNull())
    set_aside = events.where(F.col("starred_at").isNull())
    return to_facts(loadable), set_aside


def validate_watchlist(watchlist: DataFrame) -> DataFrame:
    """Each entry split into owner and name; valid means exactly two non-empty parts.

    ``repeated`` flags an exact name listed more than once. The watchlist is a
    short, hand-edited list, so the window over it is small.
    """
    from pyspark.sql import Window

    parts = F.split(F.col("starred_repo"), "/", -1)
    valid = F.coalesce(
        (F.size(parts) == 2) & (F.get(parts, 0) != "") & (F.get(parts, 1) != ""), F.lit(False)
    )
    repeated = F.count(F.lit(1)).over(Window.partitionBy("starred_repo")) > 1
    return watchlist.select(
        "starred_repo",
        F.when(valid, F.get(parts, 0)).alias("owner"),
        F.when(valid, F.get(parts, 1)).alias("name"),
        valid.alias("valid"),
        F.when(F.col("starred_repo").isNull(), F.lit(False)).otherwise(repeated).alias("repeated"),
    )


def restrict_to_watchlist(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Events of repositories that are valid watchlist entries; a repeated entry adds no rows."""
    valid = validate_watchlist(watchlist).where("valid").select("starred_repo")
    return events.join(valid, "starred_repo", "left_semi")


def starred_fetch_plan(events: DataFrame, fetched_logins: DataFrame) -> DataFrame:
    """Logins seen in events without saved starred pages, with the URL to request."""
    _require_user(events)
    seen = events.where(F.col("user.login").isNotNull()).groupBy(F.col("user.login").alias("login")).agg(
        F.min("user.starred_url").alias("starred_url")
    )
    todo = seen.join(fetched_logins.select("login").distinct(), "login", "left_anti")
    return todo.select("login", strip_url_templates("starred_url").alias("url"))


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Concatenate event tables by column name, keeping every row."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
