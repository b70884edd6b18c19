"""Audiences: who starred what, how many, and how audiences overlap.

A repository's audience is the set of distinct logins among its rows, with
NULL and empty logins ignored and names compared exactly. Distinct counts are
planned by Spark as two-phase aggregates keyed by (item, user), so a hot item's
users spread over all tasks; sketches merge map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import month_start, valid_login
from starlens.operators import cooccurrence
from starlens.operators.growth import _interval, _bounds

DEFAULT_LG_K = 14


def audience_pairs(facts: DataFrame, actor_col: str = "login", item_col: str = "starred_repo") -> DataFrame:
    """Distinct (actor, item) with a usable login and a non-NULL item."""
    return (
        facts.where(valid_login(actor_col) & F.col(item_col).isNotNull())
        .select(actor_col, item_col)
        .distinct()
    )


def _audience_login(actor_col: str) -> Column:
    return F.when(valid_login(actor_col), F.col(actor_col))


def distinct_stargazers(facts: DataFrame, actor_col: str = "login", item_col: str = "starred_repo") -> DataFrame:
    """Per non-NULL item: rows (stars) and audience size (stargazers)."""
    return (
        facts.where(F.col(item_col).isNotNull())
        .groupBy(item_col)
        .agg(
            F.count(F.lit(1)).alias("stars"),
            F.count_distinct(_audience_login(actor_col)).alias("stargazers"),
        )
    )


def audience_sketches(
    facts: DataFrame, lg_k: int = DEFAULT_LG_K, actor_col: str = "login", item_col: str = "starred_repo"
) -> DataFrame:
    """Per non-NULL item: a mergeable theta sketch of its audience."""
    return (
        facts.where(F.col(item_col).isNotNull())
        .groupBy(item_col)
        .agg(F.theta_sketch_agg(_audience_login(actor_col), lg_k).alias("sketch"))
    )


def audience_size_estimates(
    facts: DataFrame, lg_k: int = DEFAULT_LG_K, actor_col: str = "login", item_col: str = "starred_repo"
) -> DataFrame:
    return audience_sketches(facts, lg_k, actor_col, item_col).select(
        item_col, F.theta_sketch_estimate("sketch").alias("stargazers_estimate")
    )


def overlap_estimate(
    facts: DataFrame,
    repo_a: str,
    repo_b: str,
    lg_k: int = DEFAULT_LG_K,
    actor_col: str = "login",
    item_col: str = "starred_repo",
) -> DataFrame:
    """One row (repo_a, repo_b, shared_estimate): intersected audience sketches, one scan.

    The ``isin`` filter reaches the Parquet scan; the two filtered sketches are
    built in the same aggregate.
    """
    rows = facts.where(F.col(item_col).isin(repo_a, repo_b))
    login = _audience_login(actor_col)
    sk_a = F.theta_sketch_agg(F.when(F.col(item_col) == repo_a, login), lg_k)
    sk_b = F.theta_sketch_agg(F.when(F.col(item_col) == repo_b, login), lg_k)
    return rows.agg(F.theta_sketch_estimate(F.theta_intersection(sk_a, sk_b)).alias("shared_estimate")).select(
        F.lit(repo_a).alias("repo_a"), F.lit(repo_b).alias("repo_b"), F.coalesce("shared_estimate", F.lit(0)).cast("bigint").alias("shared_estimate")
    )


def exact_overlap(
    facts: DataFrame, repo_a: str, repo_b: str, actor_col: str = "login", item_col: str = "starred_repo"
) -> DataFrame:
    """One row (repo_a, repo_b, shared): users with rows of both items."""
    return (
        shared_logins(facts, repo_a, repo_b, actor_col, item_col)
        .agg(F.count(F.lit(1)).alias("shared"))
        .select(F.lit(repo_a).alias("repo_a"), F.lit(repo_b).alias("repo_b"), F.col("shared").cast("bigint"))
    )


def shared_logins(
    facts: DataFrame, repo_a: str, repo_b: str, actor_col: str = "login", item_col: str = "starred_repo"
) -> DataFrame:
    """Distinct logins with rows of both items (one row per login)."""
    rows = facts.where(F.col(item_col).isin(repo_a, repo_b) & valid_login(actor_col))
    return (
        rows.groupBy(actor_col)
        .agg(
            F.max((F.col(item_col) == repo_a).cast("int")).alias("in_a"),
            F.max((F.col(item_col) == repo_b).cast("int")).alias("in_b"),
        )
        .where((F.col("in_a") == 1) & (F.col("in_b") == 1))
        .select(actor_col)
    )


def pairwise_overlap(facts: DataFrame, actor_col: str = "login", item_col: str = "starred_repo") -> DataFrame:
    """Every pair of items sharing a user: sizes, shared users and Jaccard similarity."""
    pairs = audience_pairs(facts, actor_col, item_col)
    shared = cooccurrence.shared_users(pairs, actor_col, item_col, sizing=facts)
    sizes = pairs.groupBy(item_col).agg(F.count(F.lit(1)).alias("users"))
    sa = sizes.select(F.col(item_col).alias("repo_a"), F.col("users").alias("users_a"))
    sb = sizes.select(F.col(item_col).alias("repo_b"), F.col("users").alias("users_b"))
    return (
        shared.select(F.col("item_a").alias("repo_a"), F.col("item_b").alias("repo_b"), F.col("n").alias("shared"))
        .join(sa, "repo_a")
        .join(sb, "repo_b")
        .select(
            "repo_a",
            "repo_b",
            "users_a",
            "users_b",
            "shared",
            (F.col("shared") / (F.col("users_a") + F.col("users_b") - F.col("shared"))).alias("jaccard"),
        )
    )


def watched_repos(watchlist: DataFrame, item_col: str = "starred_repo") -> DataFrame:
    """Distinct exact repository names of a watchlist."""
    return watchlist.where(F.col(item_col).isNotNull()).select(item_col).distinct()


def pairwise_overlap_sketch(
    facts: DataFrame,
    watchlist: DataFrame,
    lg_k: int = DEFAULT_LG_K,
    actor_col: str = "login",
    item_col: str = "starred_repo",
) -> DataFrame:
    """Estimated shared users for every pair of watched items, from per-item sketches.

    Pairs range over the watchlist, a hand-maintained list, so its square is
    small; the facts are reduced to one sketch per watched item first. Names
    are numbered and paired by number, and only then joined with the sketches.
    """
    watched = watched_repos(watchlist, item_col)
    sketches = audience_sketches(facts.join(watched, item_col, "left_semi"), lg_k, actor_col, item_col)
    numbered = watched.select(F.col(item_col).alias("repo_a"), F.row_number().over(Window.orderBy(item_col)).alias("i"))
    later = numbered.where("i > 1").select(F.col("repo_a").alias("repo_b"), F.explode(F.sequence(F.lit(1), F.col("i") - 1)).alias("i"))
    pairs = (
        numbered.join(later, "i")
        .join(sketches.select(F.col(item_col).alias("repo_a"), F.col("sketch").alias("sk_a")), "repo_a", "left")
        .join(sketches.select(F.col(item_col).alias("repo_b"), F.col("sketch").alias("sk_b")), "repo_b", "left")
    )
    est = F.when(
        F.col("sk_a").isNotNull() & F.col("sk_b").isNotNull(),
        F.theta_sketch_estimate(F.theta_intersection("sk_a", "sk_b")),
    )
    return pairs.select("repo_a", "repo_b", F.coalesce(est, F.lit(0)).cast("bigint").alias("shared_estimate"))


def exclusive_stargazers(
    facts: DataFrame, watchlist: DataFrame, actor_col: str = "login", item_col: str = "starred_repo"
) -> DataFrame:
    """Per watched item with rows: its audience size and how many of them starred no other watched item."""
    watched = facts.join(watched_repos(watchlist, item_col), item_col, "left_semi")
    pairs = audience_pairs(watched, actor_col, item_col)
    per_user = F.count(F.lit(1)).over(Window.partitionBy(actor_col))
    # An item may have rows without a usable login only.
    none = watched.select(item_col).distinct().select(item_col, F.lit(0).alias("n_watched"))
    counted = pairs.withColumn("n_watched", per_user).select(item_col, "n_watched").unionByName(none)
    return counted.groupBy(item_col).agg(
        F.count_if(F.col("n_watched") > 0).alias("stargazers"), F.count_if(F.col("n_watched") == 1).alias("exclusive")
    )


def repo_count_histogram(facts: DataFrame, actor_col: str = "login", item_col: str = "starred_repo") -> DataFrame:
    """How many users starred n distinct items, for each n that occurs (n may be 0)."""
    per_user = (
        facts.where(valid_login(actor_col))
        .groupBy(actor_col)
        .agg(F.count_distinct(item_col).cast("int").alias("n_repos"))
    )
    return per_user.groupBy("n_repos").agg(F.count(F.lit(1)).alias("users"))


def first_times(
    facts: DataFrame, actor_col: str = "login", item_col: str = "starred_repo", time_col: str = "starred_at"
) -> DataFrame:
    """(actor, item, first_at): each user's earliest row per item."""
    return (
        facts.where(valid_login(actor_col) & F.col(item_col).isNotNull())
        .groupBy(actor_col, item_col)
        .agg(F.min(time_col).alias("first_at"))
    )


def adoption_order(
    facts: DataFrame, actor_col: str = "login", item_col: str = "starred_repo", time_col: str = "starred_at"
) -> DataFrame:
    """(repo_first, repo_second, users): users who starred the first strictly before the second."""
    firsts = first_times(facts, actor_col, item_col, time_col)
    pairs = cooccurrence.ordered_first_counts(firsts, actor_col, item_col, "first_at", sizing=facts)
    return pairs.select(
        F.col("item_a").alias("repo_first"), F.col("item_b").alias("repo_second"), F.col("n").alias("users")
    )


def new_users_monthly(facts: DataFrame, actor_col: str = "login", time_col: str = "starred_at") -> DataFrame:
    """Per calendar month: users whose first row falls in it, and the running total.

    The running total is a window over the calendar (one row per month), whose
    size is bounded by the time span, not by the data.
    """
    lo, hi = _bounds(facts, time_col)
    firsts = (
        facts.where(valid_login(actor_col))
        .groupBy(actor_col)
        .agg(F.min(time_col).alias("first_at"))
        .groupBy(month_start("first_at").alias("date_month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    calendar = facts.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi, _interval("1 MONTH"))).alias("date_month")
    )
    w = Window.orderBy("date_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(firsts, "date_month", "left")
        .withColumn("new_users", F.coalesce("n", F.lit(0)).cast("bigint"))
        .withColumn("total_users", F.sum("new_users").over(w))
        .select("date_month", "new_users", "total_users")
    )


def cumulative_distinct(
    facts: DataFrame, actor_col: str = "login", item_col: str = "starred_repo", time_col: str = "starred_at"
) -> DataFrame:
    """Running audience size per item and month, from the item's first month to the calendar end."""
    from starlens.operators.growth import _month_rows, monthly_counts

    newcomers = (
        first_times(facts, actor_col, item_col, time_col)
        .groupBy(month_start("first_at").alias("date_month"), F.col(item_col))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    rows = _month_rows(
        facts, monthly_counts(facts, time_col, item_col), time_col, item_col, from_first_month=True, quiet_value=F.lit(0)
    ).select(item_col, "date_month")
    w = Window.partitionBy(item_col).orderBy("date_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.join(newcomers, ["date_month", item_col], "left")
        .withColumn("stargazers", F.sum(F.coalesce("new_users", F.lit(0))).over(w).cast("bigint"))
        .select("date_month", item_col, "stargazers")
    )


def approx_monthly_audience(
    facts: DataFrame, lg_k: int = DEFAULT_LG_K, actor_col: str = "login", item_col: str = "starred_repo", time_col: str = "starred_at"
) -> DataFrame:
    """Estimated distinct users per (month, non-NULL item) from theta sketches of ``2**lg_k`` entries.

    A theta sketch keeps every hash until it holds ``2**lg_k`` of them, so
    groups up to that size are counted exactly and larger ones with a relative
    standard error near ``2**(-lg_k/2)``; each group's state stays bounded and
    merges map-side.
    """
    return (
        facts.where(F.col(item_col).isNotNull())
        .groupBy(month_start(time_col).alias("date_month"), F.col(item_col))
        .agg(F.theta_sketch_agg(_audience_login(actor_col), lg_k).alias("sketch"))
        .select(
            "date_month",
            item_col,
            F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("stargazers_estimate"),
        )
    )


def user_cohorts(events_flat: DataFrame, actor_col: str = "login", item_col: str = "starred_repo") -> DataFrame:
    """(login, repos): every item of every row of a user, sorted (NULL first), duplicates kept.

    NULL logins form one group. Items are collected inside a struct so NULL
    items are kept (``collect_list`` drops bare NULLs).
    """
    return (
        events_flat.groupBy(actor_col)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(item_col).alias("r")))).alias("rs"))
        .select(actor_col, F.transform("rs", lambda x: x["r"]).alias("repos"))
        .orderBy(actor_col)
    )


def top_co_starred(events: DataFrame, k: int = 10) -> DataFrame:
    """Per starred repository: the k other repositories most listed by its distinct stargazers.

    Reads ``other_starred_repos`` arrays; each array is bounded by one user's
    stars, and the counts are pre-aggregated before ranking.
    """
    listed = (
        events.where(F.col("user.login").isNotNull())
        .select("starred_repo", F.col("user.login").alias("login"), F.explode("other_starred_repos").alias("other_repo"))
        .where(F.col("other_repo").isNotNull() & (F.col("other_repo") != F.col("starred_repo")))
    )
    counts = listed.groupBy("starred_repo", "other_repo").agg(F.count_distinct("login").alias("users"))
    w = Window.partitionBy("starred_repo").orderBy(F.col("users").desc(), F.col("other_repo").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("starred_repo", "rank", "other_repo", "users")
    )


def top_listed_other_repos(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent elements of ``other_starred_repos`` over all rows (repeats counted).

    Counts are exact: a partial aggregate per task, so only one row per
    distinct repository and task is shuffled.
    """
    counts = (
        events.select(F.explode("other_starred_repos").alias("other_repo"))
        .where(F.col("other_repo").isNotNull())
        .groupBy("other_repo")
        .agg(F.count(F.lit(1)).alias("count_estimate"))
    )
    return counts.orderBy(F.col("count_estimate").desc(), F.col("other_repo").asc()).limit(k)


def cohort_retention(facts: DataFrame, actor_col: str = "login", time_col: str = "starred_at") -> DataFrame:
    """Monthly cohorts: users grouped by the UTC month of their first row, followed month by month.

    Returns (cohort_month, months_since, active_users, cohort_size, retention)
    for every month from the cohort's own (months_since 0) to the last month in
    which any of its users has a row. active_users counts the cohort's users
    with at least one row in that month; retention is active_users / cohort_size.

    Each user's active months are gathered in one aggregate keyed by the user
    (partial per task, so a heavy user ships at most one month set per task),
    and the set is bounded by the months of the time span, not by the rows.
    """
    months = (
        facts.where(valid_login(actor_col) & F.col(time_col).isNotNull())
        .groupBy(actor_col)
        .agg(F.collect_set(month_start(time_col)).alias("months"))
    )
    active = months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("date_month")
    )
    counts = active.groupBy("cohort_month", "date_month").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("date_month") == F.col("cohort_month"), F.col("active_users"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        F.months_between("date_month", "cohort_month").cast("int").alias("months_since"),
        "active_users",
        size.alias("cohort_size"),
    ).withColumn("retention", F.col("active_users") / F.col("cohort_size"))


def daily_audiences(facts: DataFrame, lg_k: int = 15, time_col: str = "starred_at", actor_col: str = "login", item_col: str = "starred_repo") -> DataFrame:
    """(day, item, sketch): a theta sketch of the users of each item and UTC day."""
    rows = facts.where(valid_login(actor_col) & F.col(item_col).isNotNull())
    return rows.groupBy(F.col(time_col).cast("date").alias("day"), item_col).agg(
        F.theta_sketch_agg(actor_col, lg_k).alias("sketch")
    )


def period_audiences(daily: DataFrame, from_day: str, to_day: str, lg_k: int = 15, item_col: str = "starred_repo") -> DataFrame:
    """(item, stargazers_estimate, new_estimate) of a period, both days included, from daily sketches alone.

    Several sketches of a day and item count as one, since merging them is
    harmless. New users have no row of the item before the period.
    """
    before = F.col("day") < F.lit(from_day).cast("date")

    def merged(where: Column) -> Column:
        return F.theta_union_agg(F.when(where, F.col("sketch")), lg_k)

    merges = daily.where(F.col("day") <= F.lit(to_day).cast("date")).groupBy(item_col).agg(
        merged(~before).alias("period"), merged(before).alias("before"), F.count_if(~before).alias("days")
    )
    return merges.where("days > 0").select(
        item_col,
        F.theta_sketch_estimate("period").alias("stargazers_estimate"),
        F.theta_sketch_estimate(F.theta_difference("period", "before")).alias("new_estimate"),
    )


def totals_by_level(facts: DataFrame, time_col: str = "starred_at", actor_col: str = "login", item_col: str = "starred_repo") -> DataFrame:
    """Rows and distinct users at nine levels: all, owner or repository, by no period, year or month.

    Columns: scope, period, owner, item, year, month, stars, stargazers. What a
    level does not tell apart is NULL; so are the owner and item of rows without
    one, which ``scope`` distinguishes. Rows are first counted per user, item and
    month. All of a user's counts then lie in one partition, where sorting marks
    the first one in each group of every level. Groups of the finest level sum
    these marks, so the levels themselves are made from few rows.
    """
    per_user = facts.groupBy(
        item_col, F.year(time_col).alias("year"), F.month(time_col).alias("month"), _audience_login(actor_col).alias("actor")
    ).agg(F.count(F.lit(1)).alias("n"))
    marked = per_user.withColumn("owner", F.substring_index(item_col, "/", 1))
    scopes = {"all": [], "owner": ["owner"], "repository": ["owner", item_col]}
    periods = {"all": [], "year": ["year"], "month": ["year", "month"]}
    levels = {(scope, period): scopes[scope] + periods[period] for scope in scopes for period in periods}
    # Each order sorts the groups of several levels together.
    orders = [["owner", item_col, "year", "month"], ["owner", "year", "month"], ["year", "month"]]
    firsts = {}
    for order in orders:
        w = Window.partitionBy("actor").orderBy(*order)
        marks = {}
        for level, names in levels.items():
            if level not in firsts and names == order[: len(names)]:
                group = F.struct(F.lit(True).alias("any"), *names)
                firsts[level] = "first_" + "_".join(level)
                marks[firsts[level]] = F.col("actor").isNotNull() & ~F.lag(group).over(w).eqNullSafe(group)
        marked = marked.withColumns(marks)
    finest = marked.groupBy("owner", item_col, "year", "month").agg(
        F.sum("n").alias("n"), *[F.count_if(c).alias(c) for c in firsts.values()]
    )

    def filled(column: str) -> Column:
        """The column at levels that tell it apart."""
        return F.when(F.array_contains("level.names", column), F.col(column)).alias(column)

    each = F.array(
        *[
            F.struct(
                F.lit(scope).alias("scope"),
                F.lit(period).alias("period"),
                F.array(*map(F.lit, names)).cast("array<string>").alias("names"),
                F.col(firsts[scope, period]).alias("users"),
            )
            for (scope, period), names in levels.items()
        ]
    )
    columns = ["owner", item_col, "year", "month"]
    return (
        finest.select("*", F.explode(each).alias("level"))
        .select("level.scope", "level.period", *map(filled, columns), "n", "level.users")
        .groupBy("scope", "period", *columns)
        .agg(F.sum("n").alias("stars"), F.sum("users").alias("stargazers"))
    )
