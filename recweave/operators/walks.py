"""Repeatable random walks on a bipartite graph, and what is derived from them.

A walk step picks a uniform neighbour by joining the walker, keyed by
``(node, floor(u * degree))``, to the numbered adjacency list ``(node, idx,
neighbour)``. Join keys include the drawn index, so walkers crowding onto a
popular node still spread over many keys. Adjacency indices come from
:func:`group_index`, which numbers each node's neighbours without sorting a
popular node's whole list in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recweave.functions.core import uniform
from recweave.operators.clean import maybe_broadcast


def group_index(df: DataFrame, group: str, order: str | list, out: str = "idx") -> DataFrame:
    """0-based position of each row within its ``group`` in ``order``.

    Rows are range-partitioned and sorted on (group, order), so a large
    group spans several partitions; each partition numbers its rows per
    group, and a small table of per-(group, partition) counts gives every
    partition its starting offset within the group.
    """
    order = [order] if isinstance(order, str) else order
    ordered = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid", group).orderBy(*order)
    tagged = tagged.withColumn("_pos", F.row_number().over(local) - 1)
    sizes = tagged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_pid", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"))
    offsets = offsets.select(F.col(group).alias("_group"), F.col("_pid").alias("_part"), "_off")
    same = (F.col("_pid") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group"))
    return tagged.join(offsets, same).withColumn(out, (F.col("_off") + F.col("_pos")).cast("long")).drop(
        "_pid", "_pos", "_off", "_group", "_part"
    )


def adjacency(edges: DataFrame, node: str, neighbor: str) -> tuple[DataFrame, DataFrame]:
    """``(node, idx, neighbor)`` in ascending neighbour order, and ``(node, degree)``."""
    e = edges.select(F.col(node).alias("node"), F.col(neighbor).alias("nbr")).distinct()
    numbered = group_index(e, "node", "nbr", "idx")
    degree = e.groupBy("node").agg(F.count(F.lit(1)).alias("deg"))
    return numbered, degree


def _hop(walkers: DataFrame, adj: DataFrame, deg: DataFrame, draw, out: str) -> DataFrame:
    """Move every walker from ``cur`` to a uniform neighbour named ``out``."""
    with_deg = walkers.join(maybe_broadcast(deg.withColumnRenamed("node", "cur")), "cur")
    picked = with_deg.withColumn("idx", F.floor(draw * F.col("deg")).cast("long")).drop("deg")
    lookup = adj.select(F.col("node").alias("cur"), "idx", F.col("nbr").alias(out))
    return picked.join(lookup, ["cur", "idx"]).drop("idx")


def item_user_walks(
    edges: DataFrame,
    user: str,
    item: str,
    num_walks: int = 10,
    walk_len: int = 2,
    stop_prob: float = 0.5,
    seed: int = 42,
    walk_key=None,
    stopping: bool = True,
) -> DataFrame:
    """Walks item -> user -> item from every item with an edge.

    Returns ``(start, walk, step, via, node)``; ``walk_key`` replaces the walk
    number in the draw keys (used for single pair walks). Step 1 always
    happens; with ``stopping``, a later step t ends the walk when
    ``u(s, w, t, 'stop') < stop_prob``.
    """
    e = edges.select(F.col(user).alias("_u"), F.col(item).alias("_i")).where(F.col("_u").isNotNull() & F.col("_i").isNotNull()).distinct()
    users_of, item_deg = adjacency(e, "_i", "_u")
    items_of, user_deg = adjacency(e, "_u", "_i")
    users_of, items_of = users_of.checkpoint(eager=True), items_of.checkpoint(eager=True)
    starts = e.select(F.col("_i").alias("start")).distinct()
    walkers = starts.select(
        "start", F.explode(F.sequence(F.lit(1), F.lit(num_walks))).alias("walk"), F.col("start").alias("cur")
    )
    wkey = F.col("walk") if walk_key is None else F.lit(walk_key)
    steps = []
    for t in range(1, walk_len + 1):
        if t > 1 and stopping:
            walkers = walkers.where(uniform(seed, F.col("start"), wkey, F.lit(t), F.lit("stop")) >= stop_prob)
        at_user = _hop(walkers, users_of, item_deg, uniform(seed, F.col("start"), wkey, F.lit(t), F.lit("u")), "via")
        moved = _hop(
            at_user.withColumnRenamed("cur", "_prev").withColumnRenamed("via", "cur"),
            items_of,
            user_deg,
            uniform(seed, F.col("start"), wkey, F.lit(t), F.lit("i")),
            "node",
        ).withColumnRenamed("cur", "via")
        step = moved.select("start", "walk", F.lit(t).alias("step"), F.col("_prev").alias("src"), "via", "node").checkpoint(eager=True)
        steps.append(step)
        walkers = step.select("start", "walk", F.col("node").alias("cur"))
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


def importance_neighbors(walks: DataFrame, k: int = 3) -> DataFrame:
    """Each start's ``k`` most visited other nodes, with visits scaled to sum to one."""
    visits = walks.where(F.col("node") != F.col("start")).groupBy("start", "node").agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("start").orderBy(F.col("visits").desc(), F.col("node").asc())
    top = visits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    total = top.groupBy("start").agg(F.sum("visits").alias("_t"))
    return top.join(total, "start").withColumn("weight", F.col("visits") / F.col("_t")).drop("_t")
