"""Vector similarity at catalogue scale: exact blocked top-k, an inverted-file
approximation, and the session scorers built on them.

All-pairs scoring is a blocked matrix product. Probes and candidates are packed
into blocks of vectors, which are stored once and then meet in a Cartesian
product that reads them from there, so what is shuffled and written grows with
the vectors and not with their pairs. Each task multiplies two blocks at a time
with NumPy and keeps each probe's k best. A final ``row_number() <= k`` over
those partial lists gives the exact answer. Searches within the cells of an
inverted file group the few blocks of each cell by shuffle instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recweave.operators.clean import maybe_broadcast
from recweave.operators.prep import dense_index

# Rows per block of the blocked matrix product.
BLOCK = 1024

TOPK_SCHEMA = "pid string, cid string, score double"
PRODUCT_SCHEMA = TOPK_SCHEMA + ", asked boolean"

# Numbers in one packed block of vectors (4 MB), and blocks of candidates that a task goes through.
BLOCK_NUMBERS = 2**19
TASK_BLOCKS = 32

# The same for products of listed pairs, whose blocks are larger (16 MB), and pairs that are multiplied at once.
PAIR_NUMBERS = 2**21
PAIR_BLOCKS = 8
PAIRS_AT_ONCE = 8192


def usable(col: str, width: int) -> F.Column:
    """Whether the vector has ``width`` values and is not all zeros."""
    v = F.col(col)
    return v.isNotNull() & (F.size(v) == width) & F.exists(v, lambda x: x != 0)


def unit_or_null(col: str, width: int) -> F.Column:
    """The vector scaled to unit length in double when it has ``width`` values and is not all zeros."""
    return F.when(usable(col, width), scaled_to_unit(F.col(col)))


def scaled_to_unit(v: F.Column) -> F.Column:
    """``v / |v|`` in double with the length computed once per row.

    The squared length is the accumulator of ``aggregate`` and the scaling
    runs in its finish step, where the length is a bound value; an outer
    length expression inside ``transform`` would be re-evaluated for every
    element.
    """
    return F.aggregate(
        v,
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
        lambda acc: F.transform(v, lambda x: x.cast("double") / F.sqrt(acc)),
    )


def _block_top_k(k: int, drop_self: bool, per_probe_k: bool = False):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        probes = pdf[pdf["_side"] == 0]
        cands = pdf[pdf["_side"] == 1]
        if probes.empty or cands.empty:
            return pd.DataFrame({"pid": [], "cid": [], "score": []})
        P = np.stack(probes["vec"].to_numpy()).astype(np.float64)
        C = np.stack(cands["vec"].to_numpy()).astype(np.float64)
        pids = probes["id"].to_numpy()
        cids = cands["id"].to_numpy()
        order = np.argsort(cids, kind="stable")
        C, cids = C[order], cids[order]
        S = P @ C.T
        if drop_self:
            S[pids[:, None] == cids[None, :]] = -np.inf
        out_p, out_c, out_s = [], [], []
        ks = probes["_k"].to_numpy() if per_probe_k else None
        for i in range(S.shape[0]):
            row = S[i]
            kk = min(int(ks[i]) if per_probe_k else k, S.shape[1])
            if kk < row.size:
                thr = np.partition(row, row.size - kk)[row.size - kk]
                idx = np.nonzero(row >= thr)[0]
            else:
                idx = np.arange(row.size)
            idx = idx[np.isfinite(row[idx])]
            # Candidates are sorted by id, so a stable sort on -score breaks ties by id.
            idx = idx[np.argsort(-row[idx], kind="stable")][:kk]
            out_p.extend([pids[i]] * len(idx))
            out_c.extend(cids[idx])
            out_s.extend(row[idx])
        return pd.DataFrame({"pid": out_p, "cid": out_c, "score": np.asarray(out_s, dtype=np.float64)})

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``id``, ``vec``, ``_k`` and ``_also`` as blocks: all ids and numbers of each block in one row."""
    texts = pa.list_(pa.string())
    schema = pa.schema({"ids": texts, "ks": pa.list_(pa.int32()), "numbers": pa.binary(), "also": pa.list_(texts)})
    for batch in batches:
        width = max(len(batch.column(1)[0]) if len(batch) else 0, 1)
        rows = max(BLOCK_NUMBERS // width, 1)
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            numbers = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ids, ks, also = (part.column(c).to_pylist() for c in (0, 2, 3))
            yield pa.RecordBatch.from_pylist([{"ids": ids, "ks": ks, "numbers": numbers.tobytes(), "also": also}], schema)


def _best(row: np.ndarray, cid: np.ndarray, score: np.ndarray, ks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``ks[row]`` highest scores of each row, ties by candidate id."""
    order = np.lexsort((cid, -score, row))
    row, cid, score = row[order], cid[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < ks[row]
    return row[kept], cid[kept], score[kept]


def _candidates(S: np.ndarray, ks: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``S`` of all scores that can be among their row's ``ks`` highest, given the lowest kept so far."""
    n = S.shape[1]
    floor = floor.copy()
    for i in np.nonzero(np.isneginf(floor) & (ks < n))[0]:
        floor[i] = np.partition(S[i], n - ks[i])[n - ks[i]]
    return np.nonzero((S >= floor[:, None]) & np.isfinite(S))


def _product_top_k(drop_self: bool):
    """Top lists from pairs of packed blocks; pairs of one probe block that follow each other share one list.

    Products with the candidates that a probe asks for are rows of their own.
    """

    def listed(pids: np.ndarray, best: tuple, asked: bool = False) -> pa.RecordBatch:
        row, cid, score = best
        columns = [pa.array(pids[row], pa.string()), pa.array(cid.astype(object), pa.string()), pa.array(score), pa.array(np.full(len(row), asked))]
        return pa.RecordBatch.from_arrays(columns, ["pid", "cid", "score", "asked"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for at in range(len(batch)):
                number, ids, ks_list, numbers, also, cids, others = (c[at] for c in batch.columns)
                if number.as_py() != block:
                    if block is not None:
                        yield listed(pids, best)
                    block, pids = number.as_py(), np.array(ids.as_py(), object)
                    ks = np.array(ks_list.as_py(), np.int64)
                    P = np.frombuffer(numbers.as_buffer()).reshape(len(pids), -1).copy()
                    best = np.zeros(0, np.int64), np.zeros(0, "U1"), np.zeros(0)
                    lists = also.as_py()
                    asking = np.repeat(np.arange(len(pids)), [len(x or ()) for x in lists])
                    asked = np.array([c for x in lists for c in x or ()], object)
                cid = np.array(cids.as_py(), object)
                S = P @ np.frombuffer(others.as_buffer()).reshape(len(cid), -1).T
                if len(asked):
                    place = pd.Index(cid).get_indexer(asked)
                    i, j = asking[place >= 0], place[place >= 0]
                    known = ~np.isnan(S[i, j])
                    i, j = i[known], j[known]
                    yield listed(pids, (i, cid[j], S[i, j]), True)
                S[np.isnan(S)] = -np.inf
                if drop_self:
                    own = pd.Index(cid).get_indexer_for(pids) if pd.Index(cid).is_unique else None
                    if own is None:
                        S[pids[:, None] == cid[None, :]] = -np.inf
                    else:
                        S[np.nonzero(own >= 0)[0], own[own >= 0]] = -np.inf
                row, _, score = best
                floor = np.full(len(pids), -np.inf)
                full = np.bincount(row, minlength=len(pids)) >= ks
                lowest = np.full(len(pids), np.inf)
                np.minimum.at(lowest, row, score)
                floor[full] = lowest[full]
                i, j = _candidates(S, ks, floor)
                best = _best(np.concatenate([row, i]), np.concatenate([best[1], cid[j].astype(str)]), np.concatenate([score, S[i, j]]), ks)
        if block is not None:
            yield listed(pids, best)

    return run


def _packed(rows: DataFrame, once: bool = False) -> DataFrame:
    """Stored blocks of the distinct ids among ``rows`` of ``id``, ``vec``, ``_k`` and ``_also``."""
    rows = rows.where(F.col("id").isNotNull() & F.col("vec").isNotNull())
    rows = rows if once else rows.dropDuplicates(["id"])
    schema = "ids array<string>, ks array<int>, numbers binary, also array<array<string>>"
    return rows.select("id", "vec", "_k", "_also").mapInArrow(_pack, schema).checkpoint()


def _all_pairs_top_k(probes: DataFrame, cands: DataFrame, drop_self: bool, once: bool) -> DataFrame:
    """Partial top lists of all ``probes`` against all ``cands``."""
    left = _packed(probes, once).withColumn("block", F.monotonically_increasing_id())
    right = _packed(cands).select(F.col("ids").alias("cids"), F.col("numbers").alias("others"))
    right = right.coalesce(-(-max(right.count(), 1) // TASK_BLOCKS))
    # Each pair of partitions is a task that reads both from the store; nothing is sent to all executors.
    pairs = left.select("block", "ids", "ks", "numbers", "also").join(right.hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(_product_top_k(drop_self), PRODUCT_SCHEMA)


def products_and_top_k(probes: DataFrame, cands: DataFrame, k: int) -> DataFrame:
    """``(pid, cid, score)``: each probe's k highest inner products, and those with the candidates that it asks for.

    ``probes`` has one row per ``pid``, with ``vec`` and ``also``, a list of
    candidate ids or null. A pair that is both asked for and among the highest
    may come twice. All products come from one pass over the stored vectors.
    """
    p = probes.select(F.col("pid").alias("id"), "vec", F.lit(k).alias("_k"), F.col("also").alias("_also"))
    c = cands.select(F.col("cid").alias("id"), "vec", F.lit(0).alias("_k"), F.lit(None).cast("array<string>").alias("_also"))
    w = Window.partitionBy("pid", "asked").orderBy(F.col("score").desc(), F.col("cid").asc())
    ranked = _all_pairs_top_k(p, c, False, True).withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("asked") | (F.col("_r") <= k)).select("pid", "cid", "score")


def blocked_top_k(
    probes: DataFrame,
    cands: DataFrame,
    k: int,
    drop_self: bool = False,
    key: str | None = None,
    block: int = BLOCK,
    k_col: str | None = None,
) -> DataFrame:
    """``(pid, cid, score, rank)``: each probe's k highest inner products, ties by candidate id.

    ``probes`` has ``(pid, vec)``, ``cands`` has ``(cid, vec)``, both
    ``array<double>`` of one width. With ``key``, a probe only meets the
    candidates sharing its key value (an inverted-file cell); otherwise every
    candidate, and an id that occurs several times counts once. Groups are sized
    from per-key counts so that a crowded key is split into several blocks on
    each side. With ``k_col``, each probe keeps
    its own number of results (at most that column's value), and the final
    cut is left to the caller.
    """
    pk = F.col(k_col).cast("int") if k_col else F.lit(k)
    if key is None:
        none = F.lit(None).cast("array<string>").alias("_also")
        p = probes.select(F.col("pid").alias("id"), "vec", pk.alias("_k"), none)
        c = cands.select(F.col("cid").alias("id"), "vec", F.lit(0).alias("_k"), none)
        partial = _all_pairs_top_k(p, c, drop_self, False).drop("asked")
    else:
        partial = _keyed_top_k(probes, cands, k, drop_self, key, block, pk, k_col is not None).dropDuplicates(["pid", "cid"])
    w = Window.partitionBy("pid").orderBy(F.col("score").desc(), F.col("cid").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w))
    return ranked if k_col else ranked.where(F.col("rank") <= k)


def _keyed_top_k(
    probes: DataFrame, cands: DataFrame, k: int, drop_self: bool, key: str, block: int, pk: F.Column, per_probe_k: bool
) -> DataFrame:
    """Partial top lists of ``probes`` against the ``cands`` that share their ``key``."""
    p = probes.select(F.col("pid").alias("id"), "vec", F.col(key).alias("_key"), pk.alias("_k"))
    c = cands.select(F.col("cid").alias("id"), "vec", F.col(key).alias("_key"), F.lit(0).alias("_k"))
    pn = p.groupBy("_key").agg(F.count(F.lit(1)).alias("_np"))
    cn = c.groupBy("_key").agg(F.count(F.lit(1)).alias("_nc"))
    sizes = pn.join(cn, "_key").select(
        "_key",
        F.greatest(F.lit(1), F.ceil(F.col("_np") / block)).cast("int").alias("_bp"),
        F.greatest(F.lit(1), F.ceil(F.col("_nc") / block)).cast("int").alias("_bc"),
    )
    left = p.join(sizes, "_key").select(
        F.lit(0).alias("_side"), "id", "vec", "_key", "_k",
        F.pmod(F.xxhash64("id"), F.col("_bp")).cast("int").alias("_i"),
        F.explode(F.sequence(F.lit(0), F.col("_bc") - 1)).alias("_j"),
    )
    right = c.join(sizes, "_key").select(
        F.lit(1).alias("_side"), "id", "vec", "_key", "_k",
        F.explode(F.sequence(F.lit(0), F.col("_bp") - 1)).alias("_i"),
        F.pmod(F.xxhash64("id"), F.col("_bc")).cast("int").alias("_j"),
    )
    return left.unionByName(right).groupBy("_key", "_i", "_j").applyInPandas(_block_top_k(k, drop_self, per_probe_k), TOPK_SCHEMA)


def _pack_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``cid``, ``vec`` and consecutive places as blocks that know their first place."""
    for batch in batches:
        for part, numbers in _slices(batch):
            row = {"first": part.column(2)[0].as_py(), "cids": part.column(0).to_pylist(), "others": numbers}
            yield pa.RecordBatch.from_pylist([row], pa.schema({"first": pa.int32(), "cids": pa.list_(pa.string()), "others": pa.binary()}))


def _pack_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``pid``, ``vec`` and a list of places and tags as blocks, each with its pairs in order of place."""
    for batch in batches:
        for part, numbers in _slices(batch):
            met = part.column(2)
            at, tag = (c.to_numpy() for c in met.flatten().flatten())
            row = np.repeat(np.arange(len(part), dtype=np.int32), met.value_lengths().to_numpy())
            order = np.argsort(at, kind="stable")
            packed = {"pids": part.column(0).to_pylist(), "numbers": numbers, "at": at[order].tobytes(), "tag": tag[order].tobytes(), "row": row[order].tobytes()}
            binary = {name: pa.binary() for name in ("numbers", "at", "tag", "row")}
            yield pa.RecordBatch.from_pylist([packed], pa.schema({"pids": pa.list_(pa.string())} | binary))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """Parts of a batch with at most ``PAIR_NUMBERS`` numbers in its second column, and those numbers."""
    rows = max(PAIR_NUMBERS // max(len(batch.column(1)[0]) if len(batch) else 0, 1), 1)
    for start in range(0, len(batch), rows):
        part = batch.slice(start, rows)
        yield part, part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).tobytes()


def _listed_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The products of those pairs of two blocks that the first block lists."""
    for batch in batches:
        for n in range(len(batch)):
            pids, numbers, at, tag, row, first, cids, others = (c[n] for c in batch.columns)
            at, tag, row = (np.frombuffer(x.as_buffer(), t) for x, t in ((at, np.int32), (tag, np.int64), (row, np.int32)))
            P = np.frombuffer(numbers.as_buffer()).reshape(len(pids), -1)
            C = np.frombuffer(others.as_buffer()).reshape(len(cids), -1)
            start, end = np.searchsorted(at, [first.as_py(), first.as_py() + len(cids)])
            for low in range(start, end, PAIRS_AT_ONCE):
                part = slice(low, min(low + PAIRS_AT_ONCE, end))
                i, j = row[part], at[part] - first.as_py()
                # Added from the first dimension to the last, so that sums round as those of a plain expression do.
                score = np.cumsum(P[i] * C[j], axis=1)[:, -1]
                columns = [pids.values.take(pa.array(i)), cids.values.take(pa.array(j)), pa.array(tag[part]), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["pid", "cid", "tag", "score"])


def pair_products(pairs: DataFrame, probes: DataFrame, cands: DataFrame) -> DataFrame:
    """``(pid, cid, tag, score)``: the inner product of the two vectors of every row of ``pairs``.

    ``pairs`` has ``(pid, cid)`` and a number ``tag`` that is passed through,
    ``probes`` has ``(pid, vec)`` and ``cands`` ``(cid, vec)``, one row for each
    id; pairs with an id that has no vector are left out. A join would shuffle
    two vectors for each pair. Here each vector is stored once, in a block that
    meets all blocks of the other side, and pairs are shuffled as numbers.
    """
    placed = dense_index(cands.select("cid", "vec").where(F.col("vec").isNotNull()), ["cid"], "_at")
    right = placed.select("cid", "vec", "_at").mapInArrow(_pack_places, "first int, cids array<string>, others binary").checkpoint()
    right = right.coalesce(-(-max(right.count(), 1) // PAIR_BLOCKS))
    met = pairs.join(maybe_broadcast(placed.select("cid", "_at")), "cid")
    lists = met.groupBy("pid").agg(F.collect_list(F.struct("_at", F.col("tag").cast("long").alias("tag"))).alias("_met"))
    left = probes.where(F.col("vec").isNotNull()).join(lists, "pid").select("pid", "vec", "_met")
    left = left.mapInArrow(_pack_lists, "pids array<string>, numbers binary, at binary, tag binary, row binary").checkpoint()
    return left.join(right.hint("shuffle_replicate_nl")).mapInArrow(_listed_products, "pid string, cid string, tag long, score double")


def usable_text_vectors(assets: DataFrame, width: int = 384) -> DataFrame:
    """(cid, vec): unit text vectors of the assets whose text vector is usable."""
    return assets.select(F.col("id").alias("cid"), unit_or_null("text_embedding", width).alias("vec")).where(
        F.col("vec").isNotNull()
    )


def similar_items(assets: DataFrame, k: int = 10) -> DataFrame:
    """Exact top-k cosine neighbours of every asset's text vector, without the asset itself."""
    vecs = usable_text_vectors(assets)
    return blocked_top_k(vecs.withColumnRenamed("cid", "pid"), vecs, k, drop_self=True)


def _nearest_cells(centroids: np.ndarray, n_probe: int):
    def run(batches):
        for pdf in batches:
            V = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
            S = V @ centroids.T
            n = min(n_probe, centroids.shape[0])
            top = np.argsort(-S, axis=1, kind="stable")[:, :n]
            yield pd.DataFrame({"pid": pdf["pid"], "vec": pdf["vec"], "cells": list(top.astype(np.int32))})

    return run


def ann_similar_items(assets: DataFrame, k: int = 10, n_lists: int | None = None, n_probe: int = 4, seed: int = 42) -> DataFrame:
    """Approximate top-k cosine neighbours by an inverted file over k-means cells.

    Unit text vectors are clustered with Spark ML's k-means (``n_lists``
    cells, about the square root of the catalogue by default); each asset
    is stored in its nearest cell and searched in its ``n_probe`` nearest
    cells with exact re-ranking. Probes whose cells hold fewer than
    ``min(k, others)`` candidates are answered by the exact blocked search,
    so every probe returns a full list. Only the centroids (``n_lists``
    vectors) reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vecs = usable_text_vectors(assets).checkpoint(eager=True)
    n = vecs.count()
    if n <= 1:
        return blocked_top_k(vecs.withColumnRenamed("cid", "pid"), vecs, k, drop_self=True)
    lists = n_lists or max(1, int(round(np.sqrt(n))))
    model = KMeans(k=lists, seed=seed, maxIter=20, featuresCol="features").fit(
        vecs.select(array_to_vector("vec").alias("features"))
    )
    centers = np.array([c for c in model.clusterCenters()], dtype=np.float64)
    norms = np.linalg.norm(centers, axis=1, keepdims=True)
    centers = centers / np.where(norms > 0, norms, 1.0)
    probed = vecs.withColumnRenamed("cid", "pid").mapInPandas(
        _nearest_cells(centers, n_probe), "pid string, vec array<double>, cells array<int>"
    ).checkpoint(eager=True)
    homes = probed.select(F.col("pid").alias("cid"), "vec", F.col("cells")[0].alias("cell"))
    visits = probed.select("pid", "vec", F.explode("cells").alias("cell"))
    approx = blocked_top_k(visits, homes, k, drop_self=True, key="cell")
    counts = approx.groupBy("pid").agg(F.count(F.lit(1)).alias("_got"))
    need = min(k, n - 1)
    short = probed.select("pid", "vec").join(counts, "pid", "left").where(F.coalesce(F.col("_got"), F.lit(0)) < need)
    exact = blocked_top_k(short.select("pid", "vec"), vecs, k, drop_self=True)
    return approx.join(short.select("pid"), "pid", "left_anti").unionByName(exact)
