"""Graph analytics on the star graph, as iterated DataFrame joins.

Repository graphs have one node per repository and edges weighted by shared
stargazers (from the blocked pair counts), so their size follows the number
of repositories, not of stars. Each round is a join and an aggregate; every
few rounds the state is checkpointed to the cluster's checkpoint folder so
plans stay short and a lost executor does not replay all rounds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import cut_lineage, work_path


def _bucketed_by_source(trans: DataFrame) -> tuple[DataFrame, str]:
    """Write the transition table once, bucketed by ``src``, below the checkpoint folder.

    A bucketed scan keeps its hash partitioning, so each round's join with
    the ranks shuffles only the ranks (one row per node), never the edges.
    Returns the table and its catalog name.
    """
    spark = trans.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"starlens_pagerank_edges_{uuid.uuid4().hex}"
    (
        trans.repartition(parts, "src")
        .write.bucketBy(parts, "src")
        .option("path", work_path(spark, name))
        .saveAsTable(name)
    )
    return spark.table(name), name


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """Weighted PageRank: (node, rank), ranks summing to 1.

    ``nodes`` is (node); ``edges`` is (src, dst, weight) with both directions
    present for an undirected graph. A node without out-edges spreads its
    rank evenly over all nodes. Each round reads the previous ranks twice (the
    join and the dangling mass), so every round is checkpointed to reliable
    storage: the plan stays one round deep and a lost executor costs at most
    one round. The ranks table has one row per node, so a round writes little.
    Convergence (L1 change below ``tol``) is checked every ``check_every`` rounds.
    """
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    trans, trans_table = _bucketed_by_source(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
    )
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    base = cut_lineage(
        nodes.join(has_out, "node", "left").select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    ranks = cut_lineage(base.withColumn("rank", F.lit(1.0 / n)))
    teleport = (1.0 - damping) / n
    try:
        for i in range(1, max_iter + 1):
            dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
            contrib = (
                trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            )
            new = base.join(contrib, "node", "left").select(
                "node",
                "has_out",
                (F.lit(teleport) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling / F.lit(float(n)))).alias("rank"),
            )
            new = cut_lineage(new)
            if i % check_every == 0 or i == max_iter:
                delta = (
                    new.join(ranks.select("node", F.col("rank").alias("old")), "node")
                    .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
                    .first()[0]
                )
                if delta is not None and delta < tol:
                    return new.select("node", "rank")
            ranks = new
        raise RuntimeError(f"PageRank has not converged in {max_iter} rounds")
    finally:
        # The ranks are checkpointed, so they no longer read the edge table.
        nodes.sparkSession.sql(f"DROP TABLE IF EXISTS {trans_table}")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components: (node, component) for every node with an edge, the component being its smallest node.

    ``edges`` is (src, dst), in either direction; self-loops and repeats are
    harmless. Each round points every node to the neighbour, or itself, that
    comes first in an order drawn anew for the round, and contracts the graph
    along these pointers. That removes a constant share of the nodes in
    expectation, whatever the graph's shape, so a chain of n nodes takes about
    log n rounds. Rounds go on until no edge is left. Hubs combine in each task
    before they shuffle, and joins are between checkpointed tables, which
    adaptive execution can split where a node is hot.
    """
    edges = cut_lineage(edges.where("src != dst").select("src", "dst").distinct())
    rounds = []
    while not edges.isEmpty():
        rank = len(rounds)

        def drawn(c: str, rank: int = rank) -> Column:
            return F.struct(F.xxhash64(F.lit(rank), F.col(c)).alias("h"), F.col(c).alias("node"))

        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        pointers = cut_lineage(
            both.groupBy("src")
            .agg(F.min(drawn("dst")).alias("first"))
            .select(F.col("src").alias("node"), F.least("first", drawn("src"))["node"].alias("target"))
        )
        rounds.append(pointers)
        edges = cut_lineage(
            edges.join(pointers.toDF("src", "a"), "src")
            .join(pointers.toDF("dst", "b"), "dst")
            .where("a != b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
        )
    if not rounds:
        return edges.select(F.col("src").alias("node"), F.col("src").alias("component"))
    # Follow the pointers through the rounds, from the smallest table back to the first.
    roots = rounds[-1]
    for pointers in reversed(rounds[:-1]):
        roots = cut_lineage(
            pointers.join(roots.toDF("target", "root"), "target", "left").select(
                "node", F.coalesce("root", "target").alias("target")
            )
        )
    smallest = cut_lineage(roots.groupBy("target").agg(F.min("node").alias("component")))
    return roots.join(smallest, "target").select("node", "component")


def bipartite_label_propagation(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Communities in a user-item graph by label propagation.

    ``edges`` is distinct (user, item). Items start with their own name as
    label; each round every user takes the most frequent label among its
    items, then every item the most frequent label among its users. A node
    keeps its label unless another one is more frequent (else ties go to the
    smallest label), so each change adds to the edges whose ends agree, and
    the rounds end by themselves. Returns (user labels, item labels) as (node,
    community).
    """
    edges = cut_lineage(edges)

    def vote(by: str, of: str, labels: DataFrame, current: DataFrame | None) -> DataFrame:
        counts = (
            edges.join(labels.withColumnRenamed("node", of), of)
            .groupBy(F.col(by).alias("node"), "community")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        if current is None:
            counts = counts.withColumn("own", F.lit(None).cast("string"))
        else:
            counts = counts.join(current.withColumnRenamed("community", "own"), "node")
        other = ~F.col("community").eqNullSafe(F.col("own"))
        order = F.struct((-F.col("n")).alias("n"), other.alias("other"), F.col("community"))
        first = counts.groupBy("node").agg(F.min(order).alias("first"), F.first("own").alias("own"))
        return cut_lineage(first.select("node", F.col("first.community").alias("community"), "own"))

    items = cut_lineage(edges.select(F.col("item").alias("node"), F.col("item").alias("community")).distinct())
    users = None
    while True:
        users = vote("user", "item", items, users).drop("own")
        voted = vote("item", "user", users, items)
        items = voted.drop("own")
        if voted.where("community != own").isEmpty():
            return users, items


def core_numbers(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, degree, core) of the users and of the items of a graph of distinct (user, item) edges.

    A node's core number is the largest k for which it belongs to a set of nodes
    that all have k neighbours within the set. Each node starts with its number
    of neighbours. A round lowers it to the largest h for which h neighbours
    have at least h, first for the items, then for the users, until nothing
    changes. A node's neighbours are counted by value before they are ordered,
    so a hub is no large group.
    """
    edges = cut_lineage(edges)

    def degrees(side: str) -> DataFrame:
        return edges.groupBy(F.col(side).alias("node")).agg(F.count(F.lit(1)).alias("degree"))

    def lowered(side: str, other: str, cores: DataFrame) -> DataFrame:
        per_value = (
            edges.join(cores.toDF(other, "core"), other)
            .groupBy(F.col(side).alias("node"), "core")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        reached = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("core")))
        return cut_lineage(
            per_value.withColumn("reached", reached).groupBy("node").agg(F.max(F.least("core", "reached")).alias("core"))
        )

    users = cut_lineage(degrees("user").withColumnRenamed("degree", "core"))
    total = None
    while True:
        items = lowered("item", "user", users)
        users = lowered("user", "item", items)
        # Values never rise, so an equal sum means equal values.
        previous, total = total, users.agg(F.sum("core")).first()[0]
        if total == previous:
            return degrees("user").join(users, "node"), degrees("item").join(items, "node")
