"""Exact item-pair statistics over a (user, item) table by blocked matrix products.

Counting, for every pair of items, the users they share is ``XᵀX`` for the
user x item incidence matrix X. Joining the table with itself on the user
would emit every pair of a user's items as a row and shuffle them; a heavy
user alone could emit millions. Instead:

* users are hashed into blocks of about ``users_per_block`` users;
* items are hashed into groups of about ``items_per_group`` items;
* each (user block, item group a, item group b) tile is one pandas task that
  builds the two dense incidence matrices and multiplies them with numpy.

Each input row is copied once per item group that its user has items in (one
copy when the items fit one group). Only the pre-aggregated per-tile pair counts are shuffled, and the
final ``groupBy(item_a, item_b).sum`` adds them up. Memory per task is bounded
by users_per_block x 2 x items_per_group, whatever the skew of users or items.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Weights that are added to scores in one step.
STEP = 4_000_000

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("item_a", T.StringType(), False),
        T.StructField("item_b", T.StringType(), False),
        T.StructField("n", T.LongType(), False),
    ]
)


def _block_counts(
    sizing: DataFrame, user_col: str, item_col: str, users_per_block: int, items_per_group: int
) -> tuple[int, int]:
    """Numbers of user blocks and item groups, from approximate distinct counts.

    The counts only size the tiles; results are exact whatever they are. So
    they may come from the rows before deduplication, which a partial HLL
    aggregate reads in one pass without a shuffle.
    """
    stats = sizing.agg(
        F.approx_count_distinct(user_col).alias("u"), F.approx_count_distinct(item_col).alias("i")
    ).first()
    n_users = int(stats["u"] or 0)
    n_items = int(stats["i"] or 0)
    return max(1, math.ceil(n_users / users_per_block)), max(1, math.ceil(n_items / items_per_group))


def _tiles(df: DataFrame, user_col: str, item_col: str, blocks: int, groups: int) -> DataFrame:
    """Assign every row to its tiles: (ub, ga, gb, g, user, item, value...).

    A pair of a user's items only meets in tiles of groups that the user has
    items in, so a row is copied to those alone.
    """
    g = F.pmod(F.xxhash64(F.col(item_col)), F.lit(groups)).cast("int")
    out = df.withColumns(
        {
            "ub": F.pmod(F.xxhash64(F.col(user_col)), F.lit(blocks)).cast("int"),
            "g": g,
        }
    )
    if groups > 1:
        out = out.join(out.select(user_col, F.col("g").alias("h")).distinct(), user_col)
        out = out.withColumns({"ga": F.least("g", "h"), "gb": F.greatest("g", "h")}).drop("h")
    else:
        out = out.withColumns({"ga": F.lit(0), "gb": F.lit(0)})
    return out


def _matrix(pdf: pd.DataFrame, users: pd.Index, items: np.ndarray, value: str | None) -> np.ndarray:
    """Dense users x items matrix: 1/0 presence, or the value (NaN where absent)."""
    sub = pdf[pdf["item"].isin(items)]
    rows = users.get_indexer(sub["user"])
    cols = pd.Index(items).get_indexer(sub["item"])
    if value is None:
        m = np.zeros((len(users), len(items)), dtype=np.float32)
        m[rows, cols] = 1.0
    else:
        m = np.full((len(users), len(items)), np.nan, dtype=np.float64)
        m[rows, cols] = sub[value].to_numpy(dtype=np.float64)
    return m


def shared_users(
    pairs: DataFrame,
    user_col: str = "login",
    item_col: str = "starred_repo",
    users_per_block: int = 4096,
    items_per_group: int = 512,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """(item_a, item_b, n): users shared by two distinct items, item_a < item_b, n > 0.

    ``pairs`` must hold distinct (user, item) rows without NULLs. ``sizing``
    (default: ``pairs``) is any table with the same users and items, such as
    the rows before deduplication, used only to size the tiles.
    """
    blocks, groups = _block_counts(
        pairs if sizing is None else sizing, user_col, item_col, users_per_block, items_per_group
    )
    tiled = _tiles(pairs.select(user_col, item_col), user_col, item_col, blocks, groups)
    tiled = tiled.select(
        "ub", "ga", "gb", "g", F.col(user_col).alias("user"), F.col(item_col).alias("item")
    )

    def tile(pdf: pd.DataFrame) -> pd.DataFrame:
        ga, gb = int(pdf["ga"].iat[0]), int(pdf["gb"].iat[0])
        users = pd.Index(pdf["user"].unique())
        items_a = np.sort(pdf.loc[pdf["g"] == ga, "item"].unique())
        items_b = items_a if ga == gb else np.sort(pdf.loc[pdf["g"] == gb, "item"].unique())
        if len(items_a) == 0 or len(items_b) == 0:
            return pd.DataFrame({"item_a": [], "item_b": [], "n": []})
        xa = _matrix(pdf, users, items_a, None)
        xb = xa if ga == gb else _matrix(pdf, users, items_b, None)
        c = np.rint(xa.T @ xb).astype(np.int64)
        ia, ib = np.nonzero(c)
        na, nb = items_a[ia], items_b[ib]
        keep = na < nb if ga == gb else na != nb
        na, nb, n = na[keep], nb[keep], c[ia, ib][keep]
        lo = np.where(na < nb, na, nb)
        hi = np.where(na < nb, nb, na)
        return pd.DataFrame({"item_a": lo, "item_b": hi, "n": n})

    partial = tiled.groupBy("ub", "ga", "gb").applyInPandas(tile, PAIR_SCHEMA)
    return partial.groupBy("item_a", "item_b").agg(F.sum("n").cast("bigint").alias("n"))


def ordered_first_counts(
    firsts: DataFrame,
    user_col: str = "login",
    item_col: str = "starred_repo",
    time_col: str = "first_at",
    users_per_block: int = 2048,
    items_per_group: int = 256,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """(item_a, item_b, n): users whose time for item_a is strictly before item_b's.

    ``firsts`` holds one row per (user, item) with a non-NULL time. Equal times
    count for neither order; pairs with n = 0 are left out. ``sizing`` is as
    in :func:`shared_users`.
    """
    blocks, groups = _block_counts(
        firsts if sizing is None else sizing, user_col, item_col, users_per_block, items_per_group
    )
    src = firsts.select(
        F.col(user_col).alias("user"),
        F.col(item_col).alias("item"),
        F.unix_micros(F.col(time_col)).cast("double").alias("t"),
    )
    tiled = _tiles(src, "user", "item", blocks, groups)
    tiled = tiled.select("ub", "ga", "gb", "g", "user", "item", "t")

    def tile(pdf: pd.DataFrame) -> pd.DataFrame:
        ga, gb = int(pdf["ga"].iat[0]), int(pdf["gb"].iat[0])
        users = pd.Index(pdf["user"].unique())
        items_a = np.sort(pdf.loc[pdf["g"] == ga, "item"].unique())
        items_b = items_a if ga == gb else np.sort(pdf.loc[pdf["g"] == gb, "item"].unique())
        if len(items_a) == 0 or len(items_b) == 0:
            return pd.DataFrame({"item_a": [], "item_b": [], "n": []})
        ta = _matrix(pdf, users, items_a, "t")
        tb = ta if ga == gb else _matrix(pdf, users, items_b, "t")
        before = np.empty((len(items_a), len(items_b)), dtype=np.int64)
        after = np.empty((len(items_a), len(items_b)), dtype=np.int64)
        for k in range(len(items_a)):
            col = ta[:, k : k + 1]
            before[k] = np.count_nonzero(col < tb, axis=0)
            after[k] = np.count_nonzero(col > tb, axis=0)
        out = []
        ia, ib = np.nonzero(before)
        sel = items_a[ia] != items_b[ib]
        out.append(pd.DataFrame({"item_a": items_a[ia][sel], "item_b": items_b[ib][sel], "n": before[ia, ib][sel]}))
        if ga != gb:
            ia, ib = np.nonzero(after)
            out.append(pd.DataFrame({"item_a": items_b[ib], "item_b": items_a[ia], "n": after[ia, ib]}))
        return pd.concat(out, ignore_index=True)

    partial = tiled.groupBy("ub", "ga", "gb").applyInPandas(tile, PAIR_SCHEMA)
    return partial.groupBy("item_a", "item_b").agg(F.sum("n").cast("bigint").alias("n"))


def best_missing_items(
    pairs: DataFrame,
    similar: DataFrame,
    k: int,
    users_per_block: int = 4096,
    items_per_group: int = 512,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """(user, rank, item, score): each user's ``k`` items of largest score among those they lack.

    ``pairs`` holds distinct (user, item) rows; ``similar`` is (src, dst,
    weight), with weights above 0. An item's score is the sum of its weights
    from the user's items; equal scores rank by name. A tile scores a block of
    users against a group of items and returns ``k`` rows a user, so the scores
    themselves are never shuffled. ``sizing`` is as in :func:`shared_users`.
    """
    blocks, groups = _block_counts(pairs if sizing is None else sizing, "user", "item", users_per_block, items_per_group)

    def group(item: str) -> Column:
        return F.pmod(F.xxhash64(item), F.lit(groups)).cast("int").alias("g")

    held = pairs.select(F.pmod(F.xxhash64("user"), F.lit(blocks)).cast("int").alias("ub"), "user", "item")
    near = held.select("ub", F.col("item").alias("src")).distinct().join(similar, "src")
    near = near.select("ub", group("dst"), "src", "dst", "weight").toDF("ub", "g", "src", "dst", "weight")
    if groups > 1:
        # An item is needed where it adds to a score, and in its own group, which must not offer it again.
        needed = similar.select(F.col("src").alias("item"), group("dst")).union(similar.select("src", group("src")))
        held = held.join(needed.distinct(), "item")
    else:
        held = held.withColumn("g", F.lit(0))

    def tile(held: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if held.empty or near.empty:
            return pd.DataFrame({"user": [], "rank": [], "item": [], "score": []})
        near = near.sort_values(["src", "dst"])
        starts = np.flatnonzero(~near["src"].duplicated().to_numpy())
        lengths = np.diff(np.append(starts, len(near)))
        items = np.sort(near["dst"].unique())
        to, weight = pd.Index(items).get_indexer(near["dst"]), near["weight"].to_numpy()
        user, users = pd.factorize(held["user"])
        own = pd.Index(items).get_indexer(held["item"])
        src = pd.Index(near["src"].to_numpy()[starts]).get_indexer(held["item"])
        scores = np.zeros(len(users) * len(items))
        # In order of the items, so that sums do not depend on the order of rows.
        order = np.lexsort((src, user))
        order = order[src[order] >= 0]
        reach = np.cumsum(lengths[src[order]])
        for rows in np.split(order, np.searchsorted(reach, np.arange(STEP, reach[-1] if len(reach) else 0, STEP))):
            n = lengths[src[rows]]
            at = np.repeat(starts[src[rows]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            np.add.at(scores, np.repeat(user[rows], n) * len(items) + to[at], weight[at])
        scores = scores.reshape(len(users), len(items))
        scores[user[own >= 0], own[own >= 0]] = 0
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(scores, best, axis=1)
        u, r = np.nonzero(top)
        return pd.DataFrame({"user": users[u], "rank": r + 1, "item": items[best[u, r]], "score": top[u, r]})

    keys = ["ub", "g"]
    schema = "user string, rank int, item string, score double"
    best = held.groupBy(*keys).cogroup(near.groupBy(*keys)).applyInPandas(tile, schema)
    if groups == 1:
        return best
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").asc())
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
