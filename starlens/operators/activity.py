"""User activity over time: sessions and bursts of starring.

Both operators need each user's rows in time order. A window partitioned by
user alone would put all of a hyperactive account's rows (a bot may hold a
large share of the table) into one task. Here the row-level windows are
partitioned by (user, time bucket) instead, and what crosses bucket borders is
carried by small per-bucket summaries (one row per user and active bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import valid_login

MICROS = 1_000_000
#: Rows that one task sorts and groups at a time, so that its memory does not grow with the table.
TASK_ROWS = 250_000
#: Windows of :func:`rapid_starring` that follow each other in a bucket. One row in so many is shuffled twice.
BUCKET_WINDOWS = 24


def star_sessions(
    facts: DataFrame,
    gap_seconds: int = 1800,
    actor_col: str = "login",
    item_col: str = "starred_repo",
    time_col: str = "starred_at",
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Sessions per user: a new one starts after more than ``gap_seconds`` without a row.

    Returns (login, session_start, session_end, stars, repos). Rows of all
    items count, repeats included; ``repos`` counts distinct non-NULL items.
    """
    gap, length = gap_seconds * MICROS, bucket_seconds * MICROS
    rows = facts.where(valid_login(actor_col)).select(
        F.col(actor_col).alias("login"),
        F.col(item_col).alias("item"),
        F.unix_micros(time_col).alias("us"),
    )
    # A bucket is named by its start. Rows without a time share one; with no NULL in this key, all
    # parts of the plan below read the same shuffled rows.
    rows = rows.withColumn("bucket", F.coalesce(F.col("us") - F.pmod("us", F.lit(length)), F.lit(-1)))
    # Small tables are left to adaptive execution, which gives every core a share.
    tasks = facts.count() // TASK_ROWS
    large = tasks > facts.sparkSession.sparkContext.defaultParallelism
    if large:
        rows = rows.repartition(tasks, "login", "bucket")

    # Runs of rows within one bucket. At most bucket_seconds / gap_seconds of them fit into a bucket.
    # Run 0 is within reach of the bucket's start; the rows after the last break are within reach of its end.
    wr = Window.partitionBy("login", "bucket").orderBy("us")
    whole = wr.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.col("us") - F.coalesce(F.lag("us").over(wr), "bucket")
    after = F.coalesce(F.lead("us").over(wr), F.col("bucket") + length) - F.col("us")
    run = ["login", "bucket", "run"]
    items = (
        rows.withColumns({"before": before, "after": after})
        .withColumn("run", F.count(F.when(F.col("before") > gap, 1)).over(wr))
        .withColumn("last_break", F.max(F.when(F.col("after") > gap, F.col("us"))).over(whole))
        .withColumn("open", (F.col("run") == 0) | F.coalesce(F.col("us") > F.col("last_break"), F.lit(True)))
        .groupBy(*run, "open", "item")
        .agg(F.min("us").alias("start_us"), F.max("us").alias("end_us"), F.count(F.lit(1)).alias("stars"))
    )
    bounds = [F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us")]
    totals = [*bounds, F.sum("stars").alias("stars")]
    # Most runs are out of reach of other buckets and are sessions as they stand.
    closed = items.where(~F.col("open")).groupBy(*run).agg(*totals, F.count("item").alias("repos"))

    # Open runs that continue across a bucket border form one session. Only their bounds pass this window.
    opened = items.where("open")
    runs = opened.groupBy(*run).agg(*bounds)
    if large:
        runs = runs.repartition(tasks, "login")
    wl = Window.partitionBy("login").orderBy("start_us")
    new = F.coalesce(F.col("start_us") - F.lag("end_us").over(wl) > gap, F.lit(True))
    runs = runs.withColumn("new", new).select(*run, F.sum(F.col("new").cast("int")).over(wl).alias("session"))
    # An item in several runs of a session counts once.
    joined = opened.join(runs, run).groupBy("login", "session", "item").agg(*totals)
    joined = joined.groupBy("login", "session").agg(*totals, F.count("item").alias("repos"))
    sessions = closed.drop("bucket", "run").unionByName(joined.drop("session"))
    return sessions.select(
        F.col("login").alias(actor_col),
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        "stars",
        F.col("repos").cast("int").alias("repos"),
    )


def rapid_starring(
    facts: DataFrame,
    min_repos: int = 5,
    window_seconds: int = 600,
    actor_col: str = "login",
    item_col: str = "starred_repo",
    time_col: str = "starred_at",
) -> DataFrame:
    """Users with some window [t, t + window_seconds] holding rows of >= min_repos distinct items.

    t ranges over the user's own times. Returns (login, window_start, repos)
    for the earliest such t.

    Rows are shuffled once, by user and bucket of ``BUCKET_WINDOWS`` windows. A
    window may end in the next bucket, so the rows at a bucket's start also go to
    the one before. Most buckets hold too few rows near each other and are left out.

    In the others, a row counts its item for the windows that hold the row but no
    earlier row of the item. These windows start in one interval of times. A
    running sum of +1/-1 interval events, evaluated at the user's times, gives
    every window's distinct count with one sort per (user, bucket): no frame is
    re-aggregated per row, however many rows a burst holds.
    """
    span = window_seconds * MICROS
    length = BUCKET_WINDOWS * span
    rows = facts.where(valid_login(actor_col) & F.col(time_col).isNotNull()).select(
        F.col(actor_col).alias("login"),
        F.col(item_col).alias("item"),
        F.unix_micros(time_col).alias("us"),
    )
    offset = F.pmod("us", F.lit(length))
    start = F.col("us") - offset
    buckets = F.when(offset < span, F.array(start, start - length)).otherwise(F.array(start))
    rows = rows.withColumn("bucket", F.explode(buckets))

    by_time = Window.partitionBy("login", "bucket").orderBy("us")
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (
        rows.withColumn("crowded", F.lead("us", min_repos - 1).over(by_time) - F.col("us") <= span)
        .withColumn("crowded", F.max("crowded").over(whole))
        .where("crowded")
    )

    previous = F.lag("us").over(Window.partitionBy("login", "bucket", "item").orderBy("us"))
    rows = rows.withColumn("previous", previous)
    # A row repeated at the same time counts for no window of its own.
    counts = (F.col("item").isNotNull() & F.coalesce(F.col("previous") < F.col("us"), F.lit(True))).cast("int")
    earliest = F.greatest(F.col("us") - span, F.col("previous") + 1)
    events = rows.select(
        "login",
        "bucket",
        F.inline(
            F.array(
                F.struct(earliest.alias("us"), counts.alias("delta"), F.lit(False).alias("is_start")),
                F.struct((F.col("us") + 1).alias("us"), (-counts).alias("delta"), F.lit(False).alias("is_start")),
                F.struct("us", F.lit(0).alias("delta"), (F.col("us") < F.col("bucket") + length).alias("is_start")),
            )
        ),
    )
    # Events at an instant apply before a window starting at that instant is counted.
    w = (
        Window.partitionBy("login", "bucket")
        .orderBy("us", "is_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = events.withColumn("repos", F.sum("delta").over(w))
    hits = counted.where(F.col("is_start") & (F.col("repos") >= min_repos))
    first = hits.groupBy("login").agg(F.min_by(F.struct("us", "repos"), "us").alias("h"))
    return first.select(
        F.col("login").alias(actor_col),
        F.timestamp_micros("h.us").alias("window_start"),
        F.col("h.repos").cast("int").alias("repos"),
    )


def lag_seconds(ingested: str = "ingested_at", starred: str = "starred_at"):
    return (F.unix_micros(ingested) - F.unix_micros(starred)) / F.lit(float(MICROS))


def ingestion_lag_report(facts: DataFrame, late_seconds: int = 30 * 86_400) -> DataFrame:
    """Per UTC month of loading: rows, rows later than ``late_seconds``, and the largest lag."""
    whole = F.floor(lag_seconds()).cast("bigint")
    return facts.groupBy(F.trunc("ingested_at", "month").alias("ingest_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((whole > late_seconds).cast("long")).alias("late_rows"),
        F.max(whole).alias("max_lag_seconds"),
    )


def ingestion_lag_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loading lag (seconds) per item.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is
    at most n / accuracy.
    """
    q = F.percentile_approx(lag_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (
        facts.where(F.col("starred_repo").isNotNull())
        .groupBy("starred_repo")
        .agg(q.alias("q"))
        .select(
            "starred_repo",
            F.get("q", 0).alias("lag_p50"),
            F.get("q", 1).alias("lag_p90"),
            F.get("q", 2).alias("lag_p99"),
        )
    )


def pair_summary(facts: DataFrame, actor_col: str = "login", item_col: str = "starred_repo") -> DataFrame:
    """Per (user, item): rows, distinct star times, first and last star."""
    return (
        facts.where(F.col(actor_col).isNotNull() & F.col(item_col).isNotNull())
        .groupBy(actor_col, item_col)
        .agg(
            F.count(F.lit(1)).alias("stars"),
            F.count_distinct("starred_at").cast("int").alias("distinct_times"),
            F.min("starred_at").alias("first_starred_at"),
            F.max("starred_at").alias("last_starred_at"),
        )
    )


def case_conflicts(facts: DataFrame, item_col: str = "starred_repo") -> DataFrame:
    """Item names that differ only in letter case (Unicode case folding), with their row counts.

    Rows are counted per exact name first; case folding then runs on one row
    per distinct name.
    """
    from starlens.functions import case_fold

    per_name = facts.where(F.col(item_col).isNotNull()).groupBy(item_col).agg(F.count(F.lit(1)).alias("rows"))
    folded = per_name.withColumn("name_folded", case_fold(F.col(item_col)))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("name_folded"))
    return (
        folded.withColumn("spellings", spellings)
        .where(F.col("spellings") > 1)
        .select("name_folded", item_col, "rows")
    )
