"""Growth curves: monthly counts, the month calendar, and running totals.

Every operator first reduces the fact table to one row per (month, item) with
a map-side partial aggregate, so everything after the first shuffle works on a
table bounded by months x items, not by events. Calendars are generated with
``sequence`` from scalar bounds, never by crossing tables.

Column names default to ``starred_at``, ``login`` and ``starred_repo`` but any
(time, actor, item) table works.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import epoch_millis, month_ceiling, month_start, week_start


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def monthly_counts_all(facts: DataFrame, time_col: str = "starred_at", item_col: str = "starred_repo") -> DataFrame:
    """Rows per (date_month, item), keeping the NULL-item group."""
    return facts.groupBy(month_start(time_col).alias("date_month"), F.col(item_col)).agg(
        F.count(F.lit(1)).alias("count_monthly")
    )


def monthly_counts(facts: DataFrame, time_col: str = "starred_at", item_col: str = "starred_repo") -> DataFrame:
    """(date_month, item, count_monthly): rows per item and UTC month, NULL items left out."""
    return monthly_counts_all(facts, time_col, item_col).where(F.col(item_col).isNotNull())


def _bounds(facts: DataFrame, time_col: str) -> tuple[Column, Column]:
    """First and last calendar month over all rows, as scalar subqueries.

    They read only the time column, with a partial min/max per task.
    """
    m = month_start(time_col)
    b = facts.select(F.struct(F.min(m).alias("lo"), F.max(m).alias("hi"))).scalar()
    return b.getField("lo"), b.getField("hi")


def month_calendar(facts: DataFrame, time_col: str = "starred_at", item_col: str = "starred_repo") -> DataFrame:
    """Every month from the earliest to the latest event, inclusive, without gaps."""
    bounds = facts.agg(F.min(month_start(time_col)).alias("lo"), F.max(month_start(time_col)).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", _interval("1 MONTH"))).alias("date_month"))


def _month_rows(
    facts: DataFrame,
    counts: DataFrame,
    time_col: str,
    item_col: str,
    from_first_month: bool,
    quiet_value: Column,
    bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """One row per calendar month and non-NULL item: (item, date_month, count_monthly).

    Each active (month, item) row of ``counts`` expands, within the item's
    window partition, to itself plus the quiet months up to the item's next
    active month (or the calendar's end); quiet months get ``quiet_value``.
    Unless ``from_first_month``, the item's first row also expands to the
    months from the calendar start, with a NULL count. No join and no second
    pass over the facts: the expansion runs on the monthly aggregate, which is
    already partitioned by item for the running-total window that follows.
    """
    lo_sub, hi_sub = bounds if bounds is not None else _bounds(facts, time_col)
    w = Window.partitionBy(item_col).orderBy("date_month")
    counts = counts.withColumns(
        {
            "cal_lo": lo_sub,
            "cal_hi": hi_sub,
            "next_month": F.lead("date_month").over(w),
            "prev_month": F.lag("date_month").over(w),
        }
    )
    lo, hi = F.col("cal_lo"), F.col("cal_hi")
    month = _interval("1 MONTH")
    is_first = F.col("prev_month").isNull()
    end = F.coalesce(F.add_months("next_month", -1), hi)
    row_type = "array<struct<date_month:date,count_monthly:bigint>>"

    def entry(m: Column, c: Column) -> Column:
        return F.struct(m.alias("date_month"), c.cast("bigint").alias("count_monthly"))

    active = F.transform(
        F.sequence(F.col("date_month"), end, month),
        lambda m, i: entry(m, F.when(i == 0, F.col("count_monthly")).otherwise(quiet_value)),
    )
    if from_first_month:
        months = active
    else:
        lead_in = F.when(
            is_first & (F.col("date_month") > lo),
            F.transform(
                F.sequence(lo, F.add_months("date_month", -1), month),
                lambda m: entry(m, F.lit(None)),
            ),
        ).otherwise(F.array().cast(row_type))
        months = F.concat(lead_in, active)
    return counts.select(F.col(item_col), F.explode(months).alias("r")).select(
        item_col, "r.date_month", "r.count_monthly"
    )


def month_canvas(facts: DataFrame, time_col: str = "starred_at", item_col: str = "starred_repo") -> DataFrame:
    """Every calendar month paired with every non-NULL item (months x items rows)."""
    counts = monthly_counts(facts, time_col, item_col)
    rows = _month_rows(facts, counts, time_col, item_col, from_first_month=False, quiet_value=F.lit(0))
    return rows.select("date_month", item_col)


def _running_total(df: DataFrame, item_col: str, value_col: str, out_col: str) -> DataFrame:
    w = (
        Window.partitionBy(item_col)
        .orderBy("date_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out_col, F.sum(value_col).over(w))


def cumulative_stars(
    facts: DataFrame,
    fill: str = "all",
    time_col: str = "starred_at",
    item_col: str = "starred_repo",
) -> DataFrame:
    """Running total of rows per item and month: (date_month, item, sum_cume).

    ``fill``:
      * ``"none"``: only months in which the item has rows;
      * ``"forward"``: every calendar month from the item's first month on;
      * ``"all"``: every calendar month; NULL before the item's first month.

    Ordered by date_month, then item.
    """
    counts = monthly_counts(facts, time_col, item_col)
    if fill == "none":
        rows = counts
    elif fill in ("forward", "all"):
        rows = _month_rows(
            facts, counts, time_col, item_col, from_first_month=(fill == "forward"), quiet_value=F.lit(0)
        )
    else:
        raise ValueError(f"fill must be 'none', 'forward' or 'all', not {fill!r}")
    out = _running_total(rows, item_col, "count_monthly", "sum_cume")
    return out.select("date_month", item_col, "sum_cume").orderBy("date_month", item_col)


def fill_quiet_months(totals: DataFrame, item_col: str = "starred_repo") -> DataFrame:
    """Dense running totals from a maintained (date_month, item, count_monthly, sum_cume) table of starred months.

    ``totals`` keeps the NULL-item group, whose months still extend the
    calendar. Same result as ``cumulative_stars(facts, fill="all")``.
    """
    b = totals.select(F.struct(F.min("date_month").alias("lo"), F.max("date_month").alias("hi"))).scalar()
    starred = totals.where(F.col(item_col).isNotNull()).select(
        "date_month", item_col, F.col("sum_cume").alias("count_monthly")
    )
    rows = _month_rows(
        totals, starred, "date_month", item_col, from_first_month=False, quiet_value=F.col("count_monthly"),
        bounds=(b.getField("lo"), b.getField("hi")),
    )
    return rows.select("date_month", item_col, F.col("count_monthly").alias("sum_cume")).orderBy("date_month", item_col)


def time_bounds(facts: DataFrame, time_col: str = "starred_at") -> DataFrame:
    """One row: month floor of the earliest event and month ceiling of the latest, in epoch ms."""
    b = facts.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi"))
    return b.select(
        epoch_millis(F.date_trunc("month", "lo")).alias("min_millis"),
        epoch_millis(month_ceiling("hi")).alias("max_millis"),
    )


def weekly_series(facts: DataFrame, time_col: str = "starred_at") -> DataFrame:
    """Instants from the lower month bound in steps of exactly 7 days, up to the upper bound."""
    b = time_bounds(facts, time_col)
    return b.select(
        F.explode(
            F.sequence(F.timestamp_millis("min_millis"), F.timestamp_millis("max_millis"), _interval("7 DAYS"))
        ).alias("week_start")
    )


def monthly_growth(facts: DataFrame, time_col: str = "starred_at", item_col: str = "starred_repo") -> DataFrame:
    """Month-over-month change per item from its first month, quiet months as 0."""
    counts = monthly_counts(facts, time_col, item_col)
    rows = _month_rows(facts, counts, time_col, item_col, from_first_month=True, quiet_value=F.lit(0))
    w = Window.partitionBy(item_col).orderBy("date_month")
    prev = F.lag("count_monthly").over(w)
    return (
        rows.withColumn("prev_count", prev)
        .withColumn(
            "growth_pct",
            F.when(
                F.col("prev_count").isNotNull() & (F.col("prev_count") != 0),
                (F.col("count_monthly") - F.col("prev_count")) / F.col("prev_count") * 100.0,
            ),
        )
        .select("date_month", item_col, "count_monthly", "prev_count", "growth_pct")
    )


def monthly_rank(facts: DataFrame, time_col: str = "starred_at", item_col: str = "starred_repo") -> DataFrame:
    """Competition rank of items by rows within each month (ties share a rank)."""
    counts = monthly_counts(facts, time_col, item_col)
    w = Window.partitionBy("date_month").orderBy(F.col("count_monthly").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def monthly_share(facts: DataFrame, time_col: str = "starred_at", item_col: str = "starred_repo") -> DataFrame:
    """Each item's share of the month's rows (NULL items excluded from the total)."""
    counts = monthly_counts(facts, time_col, item_col)
    total = F.sum("count_monthly").over(Window.partitionBy("date_month"))
    return counts.select(
        "date_month",
        item_col,
        F.col("count_monthly").alias("stars"),
        (F.col("count_monthly") / total).alias("share"),
    )


def weekly_counts(facts: DataFrame, time_col: str = "starred_at", item_col: str = "starred_repo") -> DataFrame:
    """Rows per (Monday-start UTC week, item)."""
    return (
        facts.where(F.col(item_col).isNotNull())
        .groupBy(week_start(time_col).alias("week_start"), F.col(item_col))
        .agg(F.count(F.lit(1)).alias("stars"))
    )


def daily_counts_dense(facts: DataFrame, time_col: str = "starred_at", item_col: str = "starred_repo") -> DataFrame:
    """Rows per UTC day and item, zero-filled between the item's first and last day."""
    daily = (
        facts.where(F.col(item_col).isNotNull())
        .groupBy(F.to_date(time_col).alias("day"), F.col(item_col))
        .agg(F.count(F.lit(1)).alias("stars"))
    )
    span = daily.groupBy(item_col).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", _interval("1 DAY"))).alias("day"), F.col(item_col))
    return days.join(daily, ["day", item_col], "left").select(
        "day", item_col, F.coalesce("stars", F.lit(0)).cast("bigint").alias("stars")
    )


def quiet_month_runs(facts: DataFrame, time_col: str = "starred_at", item_col: str = "starred_repo") -> DataFrame:
    """Maximal runs of months without rows inside each item's first-to-last month span."""
    active = monthly_counts(facts, time_col, item_col).select(item_col, "date_month")
    w = Window.partitionBy(item_col).orderBy("date_month")
    nxt = active.withColumn("next_month", F.lead("date_month").over(w))
    gaps = nxt.where(F.col("next_month") > F.add_months("date_month", 1))
    return gaps.select(
        F.col(item_col),
        F.add_months("date_month", 1).alias("first_month"),
        F.add_months("next_month", -1).alias("last_month"),
        (F.months_between("next_month", "date_month").cast("int") - 1).alias("months"),
    )


def nth_event_times(
    facts: DataFrame,
    ns: Sequence[int],
    time_col: str = "starred_at",
    item_col: str = "starred_repo",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """For each item and n in ``ns``: the n-th smallest event time (1-based).

    A plain row_number over an item would sort all of a hot item's rows in one
    task. Instead, count rows per (item, time bucket), run a cumulative sum over
    the buckets (bounded by the time span), locate the bucket holding the n-th
    row, and rank rows only inside those buckets.
    """
    micros = bucket_seconds * 1_000_000
    rows = facts.where(F.col(item_col).isNotNull()).select(
        F.col(item_col), F.col(time_col), F.floor(F.unix_micros(time_col) / F.lit(micros)).alias("bucket")
    )
    per_bucket = rows.groupBy(item_col, "bucket").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(item_col).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.withColumn("upto", F.sum("n").over(w)).withColumn("before", F.col("upto") - F.col("n"))
    targets = (
        cum.select(item_col, "bucket", "before", "upto", F.explode(F.array(*[F.lit(int(n)) for n in ns])).alias("milestone"))
        .where((F.col("milestone") > F.col("before")) & (F.col("milestone") <= F.col("upto")))
        .select(item_col, "bucket", "milestone", (F.col("milestone") - F.col("before")).alias("k"))
    )
    in_targets = rows.join(targets.select(item_col, "bucket").distinct(), [item_col, "bucket"], "left_semi")
    ranked = in_targets.withColumn(
        "k", F.row_number().over(Window.partitionBy(item_col, "bucket").orderBy(time_col))
    )
    return ranked.join(targets, [item_col, "bucket", "k"]).select(
        F.col(item_col), F.col("milestone").cast("bigint").alias("milestone"), F.col(time_col).alias("reached_at")
    )
