"""Accounts behind the logins: renamed accounts, and accounts that no longer exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import is_json, is_json_array
from starlens.sources.profiles import usable_responses


def login_history(sightings: DataFrame) -> DataFrame:
    """(account_id, login, first_seen, last_seen, current): the logins each account was seen with.

    ``sightings`` is (account_id, login, fetched_at); rows lacking the id or the
    login are ignored. An account's current login is the one seen last, ties
    going to the smallest.
    """
    seen = (
        sightings.where("account_id IS NOT NULL AND login IS NOT NULL")
        .groupBy("account_id", "login")
        .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    )
    newest = Window.partitionBy("account_id").orderBy(F.desc("last_seen"), "login")
    return seen.withColumn("current", F.row_number().over(newest) == 1)


def profile_sightings(responses: DataFrame) -> DataFrame:
    """(account_id, login, fetched_at) from the body of every usable profile response."""
    body = F.from_json("body", "id bigint, login string")
    return usable_responses(responses).select(body["id"].alias("account_id"), body["login"].alias("login"), "fetched_at")


def deleted_logins(profile_responses: DataFrame, starred_pages: DataFrame) -> DataFrame:
    """Logins whose latest answer is a 404; at equal times a 404 outweighs a 200, and other statuses say nothing."""

    def last(status: int) -> Column:
        return F.max(F.when(F.col("status") == status, F.col("fetched_at")))

    answers = profile_responses.select("login", "status", "fetched_at").unionByName(
        starred_pages.select("login", "status", "fetched_at")
    )
    times = answers.where("login IS NOT NULL").groupBy("login").agg(last(404).alias("gone"), last(200).alias("found"))
    return times.where("gone IS NOT NULL AND (found IS NULL OR gone >= found)").select("login")


def erase_from_facts(facts: DataFrame, deleted: DataFrame) -> DataFrame:
    """The fact table with deleted logins set to NULL; no row is lost, so star counts stay."""
    gone = deleted.select(F.col("login").alias("gone"))
    kept = F.when(F.col("gone").isNull(), F.col("login")).alias("login")
    return facts.join(gone, F.col("login") == F.col("gone"), "left").select(
        *[kept if c == "login" else F.col(c) for c in facts.columns]
    )


def erase_from_events(events: DataFrame, deleted: DataFrame) -> DataFrame:
    """Star events with ``user`` and ``other_starred_repos`` set to NULL for deleted logins."""
    gone = deleted.select(F.col("login").alias("gone"))
    personal = ("user", "other_starred_repos")
    return events.join(gone, F.col("user.login") == F.col("gone"), "left").select(
        *[F.when(F.col("gone").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in events.columns]
    )


def erase_from_star_pages(pages: DataFrame, deleted: DataFrame) -> DataFrame:
    """Saved stargazer pages with the ``user`` of deleted logins set to null inside the body.

    Pages without such a login keep their body as it is. A broken body, such as
    one cut short, may hold anyone's data and cannot be read, so it becomes
    empty; the page has to be fetched again in any case.
    """

    def login(element: Column) -> Column:
        return F.from_json(element, "user struct<login:string>")["user"]["login"]

    def erased(element: Column) -> Column:
        fields = F.from_json(element, "map<string,variant>")
        nobody = F.transform_values(fields, lambda k, v: F.when(k != "user", v).otherwise(F.parse_json(F.lit("null"))))
        return F.to_json(nobody)

    elements = F.from_json("body", "array<string>")
    # Pages are matched by digest, so copies of a page are treated alike and stay as many as they are.
    keyed = pages.withColumn("_digest", F.when(is_json_array("body"), F.sha2("body", 256)))
    named = keyed.where("_digest IS NOT NULL").select("_digest", F.explode(F.transform(elements, login)).alias("login"))
    found = named.join(deleted, "login").groupBy("_digest").agg(F.collect_set("login").alias("_gone"))
    items = F.transform(
        elements, lambda e: F.when(F.array_contains("_gone", login(e)), erased(e)).otherwise(e)
    )
    unreadable = F.col("_digest").isNull() & F.col("body").isNotNull() & ~is_json("body")
    body = (
        F.when(unreadable, F.lit(""))
        .when(F.col("_gone").isNull(), F.col("body"))
        .otherwise(F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")))
    )
    return keyed.join(found, "_digest", "left").select(*[body.alias(c) if c == "body" else F.col(c) for c in pages.columns])
