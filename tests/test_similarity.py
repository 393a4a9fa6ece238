import numpy as np
import pytest
from pyspark.sql import functions as F

from recweave.operators import similarity as V


def test_many_blocks_meet_without_copies(spark):
    """Exact lists over many small blocks, with ties, own numbers of results, and vectors stored once."""
    draw = np.random.default_rng(5)
    vecs = draw.integers(-2, 3, (60, 4)).astype(float)
    rows = [(f"i{n:02}", v.tolist(), 1 + n % 5) for n, v in enumerate(vecs)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        asked = spark.createDataFrame(rows, "pid string, vec array<double>, n int")
        top = V.blocked_top_k(asked, asked.select(F.col("pid").alias("cid"), "vec"), 5, drop_self=True, k_col="n")
        assert "CartesianProduct" in top._jdf.queryExecution().executedPlan().toString()
        got = {(r.pid, r["rank"]): (r.cid, r.score) for r in top.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for n, (pid, _, k) in enumerate(rows):
        best = sorted((-float(vecs[n] @ v), cid) for (cid, _, _), v in zip(rows, vecs) if cid != pid)[:k]
        assert [got[pid, i + 1] for i in range(k)] == [(cid, -score) for score, cid in best]


def test_listed_pairs_are_multiplied_without_a_vector_for_each(spark):
    from recweave.operators.similarity import pair_products

    # Made-up vectors and pairs; small batches make several blocks on both sides.
    probes = [(f"p{i}", [float(i), 1.0]) for i in range(20)] + [("none", None)]
    cands = [(f"c{i}", [1.0, float(i)]) for i in range(30)]
    pairs = [(f"p{i}", f"c{j}", i * j) for i in range(20) for j in range(0, 40, i + 1)] + [("none", "c1", 0), ("p1", "c1", 7)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        found = pair_products(
            spark.createDataFrame(pairs, "pid string, cid string, tag long"),
            spark.createDataFrame(probes, "pid string, vec array<double>"),
            spark.createDataFrame(cands, "cid string, vec array<double>"),
        )
        got = sorted(map(tuple, found.collect()))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted((p, c, t, float(p[1:]) + float(c[1:])) for p, c, t in pairs if p != "none" and int(c[1:]) < 30)
    assert "Exchange" not in plan


def test_asked_products_come_with_the_highest(spark):
    # Made-up vectors: every candidate's product with the first probe is its number.
    cands = spark.createDataFrame([(f"c{i}", [float(i), 1.0]) for i in range(9)], "cid string, vec array<double>")
    probes = spark.createDataFrame([("p", ["c2", "unknown"], [1.0, 0.0]), ("q", None, [0.0, 1.0])], "pid string, also array<string>, vec array<double>")
    got = {(r.pid, r.cid, r.score) for r in V.products_and_top_k(probes, cands, 2).collect()}
    assert got == {("p", "c8", 8.0), ("p", "c7", 7.0), ("p", "c2", 2.0), ("q", "c0", 1.0), ("q", "c1", 1.0)}
