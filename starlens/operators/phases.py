"""Phases of steady pace in monthly counts, with cuts where the pace changes."""

from __future__ import annotations

import math
from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.growth import monthly_counts

#: Total costs that differ by less are equal.
TIE = 1e-9


def _distances_to_median(levels: list[float]) -> list[float]:
    """For each first part of ``levels``, the sum of its distances to its median."""
    ordered: list[float] = []
    total, out = 0.0, [0.0]
    for level in levels:
        # A new value adds its distance to the values between which the median may lie.
        if ordered:
            low, high = ordered[(len(ordered) - 1) // 2], ordered[len(ordered) // 2]
            total += max(low - level, level - high, 0.0)
        insort(ordered, level)
        out.append(total)
    return out


def cut_phases(levels: list[float], min_months: int, penalty: float) -> list[int]:
    """Where each phase starts, in the cheapest cut.

    A phase costs its distances to its median and ``penalty``. Of equally cheap
    cuts, the one with fewer phases counts, then the one whose second, third, ...
    phase starts earlier.
    """
    n = len(levels)
    if n < 2 * min_months:
        return [0]
    # For each start: cost of the rest, its number of phases, and where its second phase starts.
    best: list[tuple[float, int, int] | None] = [None] * n + [(0.0, 0, n)]
    for start in range(n - min_months, -1, -1):
        costs = _distances_to_median(levels[start:])
        for end in range(start + min_months, n + 1):
            rest = best[end]
            if rest is None:
                continue
            found, now = (costs[end - start] + penalty + rest[0], rest[1] + 1, end), best[start]
            if now is None or found[0] < now[0] - TIE or (found[0] <= now[0] + TIE and found[1] < now[1]):
                best[start] = found
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def growth_phases(
    facts: DataFrame,
    min_months: int = 6,
    penalty: float = 5.0,
    time_col: str = "starred_at",
    item_col: str = "starred_repo",
) -> DataFrame:
    """(item, phase, first_month, last_month, stars, monthly_stars) per item and phase of steady pace.

    The levels compared are ln(1 + count) of each month from the item's first to
    the table's last, quiet months included. Each item's months are one small
    group, whatever its number of rows.
    """
    month = F.months_between("date_month", F.lit("1970-01-01").cast("date")).cast("int")
    counts = monthly_counts(facts, time_col, item_col).select(F.col(item_col).alias("item"), month.alias("month"), "count_monthly")
    last = facts.select(F.max(F.trunc(time_col, "month")).alias("date_month")).select(month).scalar()

    def cut(months: pd.DataFrame) -> pd.DataFrame:
        stars = dict(zip(months["month"].tolist(), months["count_monthly"].tolist()))
        first, end = min(stars), int(months["last"].iat[0]) + 1
        series = [stars.get(m, 0) for m in range(first, end)]
        starts = cut_phases([math.log1p(n) for n in series], min_months, penalty)
        rows = []
        for phase, (a, b) in enumerate(zip(starts, [*starts[1:], len(series)]), 1):
            rows.append((months["item"].iat[0], phase, first + a, first + b - 1, sum(series[a:b]), sum(series[a:b]) / (b - a)))
        return pd.DataFrame(rows, columns=["item", "phase", "first", "last", "stars", "monthly_stars"])

    found = counts.withColumn("last", last).groupBy("item").applyInPandas(
        cut, "item string, phase int, first int, last int, stars bigint, monthly_stars double"
    )

    def date(months: str):
        return F.add_months(F.lit("1970-01-01").cast("date"), F.col(months))

    return found.select(
        F.col("item").alias(item_col), "phase", date("first").alias("first_month"), date("last").alias("last_month"), "stars", "monthly_stars"
    )
