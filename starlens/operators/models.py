"""Predictive jobs: repository recommendations and monthly star forecasts.

Both are built from aggregates the other operators already produce: pairwise
audience similarity for recommendations, the dense monthly counts for
forecasts; model fitting uses Spark's own aggregate functions.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.audience import audience_pairs, pairwise_overlap
from starlens.operators.cooccurrence import best_missing_items
from starlens.operators.growth import _month_rows, monthly_counts
from starlens.session import cut_lineage


def recommend_items(facts: DataFrame, k: int = 10, actor_col: str = "login", item_col: str = "starred_repo") -> DataFrame:
    """Top-k unstarred items per user by item-to-item audience similarity.

    score(user, item) = sum of Jaccard similarities between ``item`` and each
    item the user starred, computed for blocks of users and groups of items.
    """
    pairs = audience_pairs(facts, actor_col, item_col).toDF("user", "item")
    sim = pairwise_overlap(facts, actor_col, item_col).select("repo_a", "repo_b", "jaccard")
    both = cut_lineage(sim.union(sim.select("repo_b", "repo_a", "jaccard")).toDF("src", "dst", "weight"))
    sizing = facts.select(F.col(actor_col).alias("user"), F.col(item_col).alias("item"))
    return best_missing_items(pairs, both, k, sizing=sizing).select(
        F.col("user").alias(actor_col), "rank", F.col("item").alias("recommended_repo"), "score"
    )


def forecast_monthly(
    facts: DataFrame,
    horizon: int = 3,
    time_col: str = "starred_at",
    item_col: str = "starred_repo",
) -> DataFrame:
    """Per item: stars forecast for the ``horizon`` months after the calendar's end.

    A least-squares line through all of the item's monthly counts since its
    first star (quiet months as 0), fitted with ``regr_slope``/``regr_intercept``;
    forecasts are clipped at 0.
    """
    counts = monthly_counts(facts, time_col, item_col)
    rows = _month_rows(facts, counts, time_col, item_col, from_first_month=True, quiet_value=F.lit(0))
    idx = F.months_between("date_month", F.lit("2000-01-01").cast("date")).cast("int")
    model = rows.withColumn("x", idx).groupBy(item_col).agg(
        F.regr_slope("count_monthly", "x").alias("slope"),
        F.regr_intercept("count_monthly", "x").alias("intercept"),
        F.avg("count_monthly").alias("mean"),
        F.max("x").alias("last_x"),
        F.max("date_month").alias("last_month"),
        F.count(F.lit(1)).alias("n_months"),
    )
    steps = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    fit = F.when(F.col("slope").isNull(), F.col("mean")).otherwise(
        F.col("intercept") + F.col("slope") * (F.col("last_x") + F.col("step"))
    )
    return steps.select(
        F.col(item_col),
        F.add_months("last_month", F.col("step")).alias("date_month"),
        F.greatest(fit, F.lit(0.0)).alias("forecast_stars"),
        F.col("n_months").cast("int").alias("history_months"),
    )


def association_rules(
    facts: DataFrame,
    min_support: float = 0.05,
    min_confidence: float = 0.5,
    actor_col: str = "login",
    item_col: str = "starred_repo",
) -> DataFrame:
    """Rules "who starred these also starred that": (antecedent, consequent, users, confidence, lift).

    Frequent sets come from Spark's parallel FP-growth. Only items that meet the
    support bound by themselves enter a user's basket, which loses no rule and
    keeps baskets short; users without such an item still count as users.
    Baskets hold numbers, which are mined faster than names. Mining reads the
    baskets several times and the rules read the frequent sets twice, so both are computed once and kept.
    """
    pairs = audience_pairs(facts, actor_col, item_col)
    users = pairs.select(actor_col).distinct().count()
    # The smallest number of users that meets the bound; half a user less keeps rounding from raising it.
    least = max(1, math.ceil(Fraction(str(min_support)) * users))
    frequent = (
        pairs.groupBy(F.col(item_col).alias("frequent"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least)
        .select("frequent")
    )
    # Few items can be that frequent. They are numbered in order of their names.
    numbered = cut_lineage(frequent.select("frequent", F.row_number().over(Window.orderBy("frequent")).alias("number")))
    baskets = cut_lineage(
        pairs.join(F.broadcast(numbered), F.col(item_col) == F.col("frequent"), "left")
        .groupBy(actor_col)
        .agg(F.collect_set("number").alias("items"))
        .select("items")
    )
    # A rule only holds items that form frequent pairs. Pairs are counted much faster than larger sets are mined.
    firsts = baskets.select("items", F.explode("items").alias("a"))
    couples = firsts.select("a", F.explode(F.filter("items", lambda b: b > F.col("a"))).alias("b"))
    couples = couples.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    paired = cut_lineage(couples.select(F.explode(F.array("a", "b")).alias("number")).agg(F.collect_set("number").alias("paired")))
    baskets = baskets.crossJoin(F.broadcast(paired)).select(F.array_intersect("items", "paired").alias("items"))
    model = FPGrowth(minSupport=(least - 0.5) / max(users, 1), minConfidence=min_confidence).fit(baskets)
    sets = model.freqItemsets.persist()
    sets.count()
    rules = cut_lineage(model.associationRules)
    sets.unpersist()
    names = numbered.agg(F.sort_array(F.collect_list("frequent")).alias("names"))

    def name(number: Column) -> Column:
        return F.get("names", number - 1)

    return rules.crossJoin(F.broadcast(names)).select(
        F.transform(F.array_sort("antecedent"), name).alias("antecedent"),
        name(F.col("consequent")[0]).alias("consequent"),
        F.round(F.col("support") * users).cast("bigint").alias("users"),
        "confidence",
        "lift",
    )
