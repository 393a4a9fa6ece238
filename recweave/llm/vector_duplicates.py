"""Near-duplicate vectors within a label, found in a forest of random-projection trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.components import connected_components

TREES = 5
# Most vectors that a fit brings to the driver; the splits are their medians.
FIT_ROWS = 20_000
LEAF_ROWS = 500
BLOCK_ROWS = 2_000
FAR = 2**62


class Forest:
    """Random split directions, one per tree and level, with a threshold per node.

    A vector within ``margin`` of a threshold goes down both sides, so close vectors part only
    where they lie far on either side of it, which differs from tree to tree.
    """

    def __init__(self, sample: np.ndarray, depth: int, cosine: float, trees: int = TREES):
        size = sample.shape[1]
        draw = np.random.default_rng(size)
        ways = draw.standard_normal((trees, depth, size))
        self.ways = ways / np.linalg.norm(ways, axis=2, keepdims=True)
        self.depth, self.cuts = depth, np.zeros((trees, 1 << depth))
        self.margin = 0.5 * math.sqrt((2 - 2 * cosine) / size)
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for level in range(depth):
                along = sample @ self.ways[tree, level]
                order = np.lexsort((along, node))
                first = np.flatnonzero(np.diff(node[order], prepend=-1))
                middle = (first + np.append(first[1:], len(order))) // 2
                self.cuts[tree, node[order][first]] = along[order[middle]]
                node = 2 * node + (along > self.cuts[tree, node])

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf number of every place of the vectors; leaves count on from tree to tree."""
        rows, found = [], []
        for tree in range(len(self.ways)):
            row, node = np.arange(len(unit)), np.ones(len(unit), np.int64)
            for level in range(self.depth):
                past = (unit @ self.ways[tree, level])[row] - self.cuts[tree, node]
                left, right = past <= self.margin, past > -self.margin
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            found.append(node + (tree << self.depth))
        return np.concatenate(rows), np.concatenate(found)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose lists have one length."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links that this leaf is the first to hold, and each vector's smallest relative in it."""
    node, weight, own = (table.column(c).to_numpy() for c in ("node", "weight", "own"))
    leaf, one, two = (table.column(c)[0].as_py() for c in ("leaf", "block1", "block2"))
    unit = _matrix(table.column("embedding"))
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    if one != two:
        linked &= own[:, None] != own[None, :]
    places = table.column("leaves").combine_chunks()
    owner = np.repeat(np.arange(len(node)), np.diff(places.offsets.to_numpy()))
    codes = places.flatten().to_numpy()
    earlier = codes < leaf
    kinds, at = np.unique(codes[earlier], return_inverse=True)
    held = np.zeros((len(node), len(kinds)), np.float32)
    held[owner[earlier], at] = 1
    links = (linked & (held @ held.T == 0)) @ weight
    root = node.copy()
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], FAR).min(axis=1, initial=FAR))
        if (least == root).all():
            break
        root = least
    some = linked.any(axis=1)
    return pa.table({"node": node[some], "links": links[some].astype(np.int64), "root": root[some]})


def near_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Id, ``n_links`` and ``component_id`` of every vector; links need equal labels and ``cosine``.

    Equal vectors of a label are one node with a weight, so copies are counted but not compared.
    A forest fitted on at most ``FIT_ROWS`` vectors deals every node to leaves, in each tree to
    several where it lies near a split; leaves grow in number with the rows. Nodes of a leaf are
    compared in double precision, a crowded leaf in pairs of blocks. A pair that meets in several
    leaves counts in the first. No pair leaves its task: it gives counts and each node's smallest
    relative, from which the components are put together.

    Vectors that are null, empty, all zero or hold a null or non-finite number, and those without
    a label, link with nothing. Vectors of different lengths never link. Repeated rows count once
    and give one row; ids must be whole numbers, and rows without one are left out.
    """
    value = F.col("embedding")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding")
    ).where("id is not null")
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    keys = ["key1", "key2"]
    keyed = usable.withColumns({k: F.xxhash64(F.lit(k), "label", "embedding") for k in keys})
    members = keyed.select("id", *keys).distinct()
    weights = members.groupBy(*keys).agg(F.min("id").alias("node"), F.count("*").alias("weight"))
    nodes = (
        keyed.join(weights.withColumnRenamed("node", "id"), [*keys, "id"])
        .dropDuplicates([*keys, "id"])
        .select(F.col("id").alias("node"), "weight", "label", "embedding", *keys)
        .checkpoint()
    )
    crowd = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    depth = max(0, math.ceil(math.log2(crowd / LEAF_ROWS)))
    sample = nodes.orderBy(F.xxhash64("node")).limit(FIT_ROWS).select("embedding").toArrow().column(0)
    lengths = np.array([len(v) for v in sample])
    forests = {int(n): Forest(_matrix(sample.filter(pa.array(lengths == n))), depth, cosine) for n in np.unique(lengths)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("embedding")])
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                if length in forests:
                    row, leaf = forests[int(length)].leaves(_matrix(part.column("embedding")))
                else:
                    row, leaf = np.arange(len(part)), np.zeros(len(part), np.int64)
                order = np.argsort(row, kind="stable")
                offsets = np.searchsorted(row[order], np.arange(len(part) + 1)).astype(np.int32)
                leaves = pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf[order]))
                yield part.append_column("leaves", leaves)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    dealt = nodes.mapInArrow(deal, f"{kinds}, leaves array<long>").withColumn("length", F.size("embedding")).drop(*keys)
    placed = dealt.withColumn("leaf", F.explode("leaves"))
    where = ["label", "length", "leaf"]
    crowded = placed.groupBy(*where).count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.coalesce(F.ceil(F.col("count") / (BLOCK_ROWS // 2)), F.lit(1))
    paired = (
        placed.join(crowded, where, "left")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumns({"block1": F.least("own", "other"), "block2": F.greatest("own", "other")})
        .drop("other", "count")
    )

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, cosine)

    found = paired.groupBy(*where, "block1", "block2").applyInArrow(compare, "node long, links long, root long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "root"))
    known = (
        nodes.select(*keys, "node", "weight")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            *keys,
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = members.join(known, keys).groupBy("id").agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (
        rows.select("id").distinct().join(linked, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the whole ``embeddings`` table."""
    found = near_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
