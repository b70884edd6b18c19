"""What was true when: accounts as they stood at the time of each star, and how long stars last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days of an account's history that are laid out in order together.
BUCKET_DAYS = 90


def _nearest_times(events: DataFrame, snapshots: DataFrame, bucket_days: int) -> DataFrame:
    """Add ``profile_at`` and ``list_at``, the times of the snapshots that describe each event.

    ``events`` has login and starred_at, ``snapshots`` login, taken_at, and
    whether it has a profile and a list. Both are put in order of time within
    buckets of a login's history. What lies before and after a bucket reaches
    it as one row, so a login with very many events is not one task's work.
    """
    taken = F.col("taken_at")
    bucket = F.floor(F.unix_seconds("at") / (bucket_days * 86_400))
    rows = events.select("login", F.col("starred_at").alias("at"), F.struct("*").alias("event")).unionByName(
        snapshots.select(
            "login",
            taken.alias("at"),
            F.when(F.col("has_profile"), taken).alias("profile_at"),
            F.when(F.col("has_list"), taken).alias("list_at"),
        ),
        allowMissingColumns=True,
    )
    rows = rows.withColumn("bucket", bucket)
    ends = rows.groupBy("login", "bucket").agg(
        F.max("profile_at").alias("profile_at"), F.max("list_at").alias("list_at"), F.min("list_at").alias("first_list_at")
    )
    account = Window.partitionBy("login")
    earlier = account.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    later = account.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    around = ends.select(
        "login",
        "bucket",
        F.max("profile_at").over(earlier).alias("profile_before"),
        F.max("list_at").over(earlier).alias("list_before"),
        F.min("first_list_at").over(later).alias("list_after"),
    )
    # A snapshot comes before an event of the same instant.
    part = Window.partitionBy("login", "bucket")
    until = part.orderBy("at", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = part.orderBy(F.desc("at"), F.col("event").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = rows.select(
        "login",
        "bucket",
        "event",
        F.max("profile_at").over(until).alias("profile_in"),
        F.max("list_at").over(until).alias("list_in"),
        F.min("list_at").over(since).alias("list_next"),
    ).where("event IS NOT NULL")
    before, after = F.greatest("list_in", "list_before"), F.least("list_next", "list_after")

    def gap(later: Column, earlier: Column) -> Column:
        return F.unix_micros(later) - F.unix_micros(earlier)

    at = F.col("event.starred_at")
    nearer = before.isNull() | (gap(after, at) < gap(at, before))
    return near.join(around, ["login", "bucket"]).select(
        "event.*",
        F.greatest("profile_in", "profile_before").alias("profile_at"),
        F.when(after.isNotNull() & nearer, after).otherwise(before).alias("list_at"),
    )


def as_they_were(events: DataFrame, snapshots: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Each event with its account's latest profile until then, and the starred list taken nearest to it.

    ``events`` has login and starred_at; other columns are carried. ``snapshots``
    is (login, taken_at, profile, starred_repos), rows of equal login and time
    being copies. Adds profile_at, profile, list_at and starred_repos, NULL where
    there is no such snapshot. Of two equally near lists the earlier counts.
    """
    known = F.col("login").isNotNull() & F.col("starred_at").isNotNull()
    once = snapshots.dropDuplicates(["login", "taken_at"])
    has = once.select(
        "login", "taken_at", F.col("profile").isNotNull().alias("has_profile"), F.col("starred_repos").isNotNull().alias("has_list")
    )
    timed = _nearest_times(events.where(known), has, bucket_days).unionByName(
        events.where(~known), allowMissingColumns=True
    )
    profiles = once.select("login", F.col("taken_at").alias("profile_at"), "profile")
    lists = once.select("login", F.col("taken_at").alias("list_at"), "starred_repos")
    return timed.join(profiles, ["login", "profile_at"], "left").join(lists, ["login", "list_at"], "left")


def removed_stars(snapshots: DataFrame) -> DataFrame:
    """(starred_repo, age_days, removed): spells of a star, by their length and whether they ended.

    A spell starts where an account lists a repository that its previous
    snapshot lacks, and ends at the next snapshot without it. One that never
    does lasts until the account's last snapshot, with ``removed`` false.
    """
    lists = snapshots.where("starred_repos IS NOT NULL").dropDuplicates(["login", "taken_at"])
    account = Window.partitionBy("login").orderBy("taken_at")
    listed = lists.select(
        "login",
        "taken_at",
        F.row_number().over(account).alias("number"),
        F.lead("taken_at").over(account).alias("next_at"),
        F.array_distinct("starred_repos").alias("repos"),
    ).select("login", "taken_at", "number", "next_at", F.explode("repos").alias("starred_repo"))
    # Consecutive snapshots have the same difference to their rank among those that list the repository.
    rank = F.row_number().over(Window.partitionBy("login", "starred_repo").orderBy("number"))
    spells = (
        listed.where("starred_repo IS NOT NULL")
        .withColumn("spell", F.col("number") - rank)
        .groupBy("login", "starred_repo", "spell")
        .agg(F.min("number").alias("first"), F.min("taken_at").alias("start"), F.max(F.struct("number", "taken_at", "next_at")).alias("last"))
        .where("first > 1")
    )
    micros = F.unix_micros(F.coalesce("last.next_at", "last.taken_at")) - F.unix_micros("start")
    return spells.select(
        "starred_repo", F.floor(micros / 86_400_000_000).cast("int").alias("age_days"), F.col("last.next_at").isNotNull().alias("removed")
    )


def survival(spells: DataFrame, item_col: str = "starred_repo") -> DataFrame:
    """Kaplan-Meier estimate: (item, age_days, at_risk, removed, survival) for each age at which spells ended.

    ``spells`` is (item, age_days, removed). Spells are counted per item and age
    first, so the windows hold at most one row per day of age.
    """
    ages = spells.groupBy(item_col, "age_days").agg(
        F.count(F.lit(1)).alias("spells"), F.count_if("removed").alias("removed")
    )
    item = Window.partitionBy(item_col)
    older = item.orderBy(F.desc("age_days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = ages.withColumn("at_risk", F.sum("spells").over(older)).where("removed > 0")
    so_far = item.orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = F.product(1 - F.col("removed") / F.col("at_risk")).over(so_far)
    return ended.select(item_col, "age_days", "at_risk", "removed", kept.alias("survival"))
