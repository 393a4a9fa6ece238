import pytest

from recweave.plans import walks as P
from tests.oracle import assert_matches

CASES = [
    (P.random_walks, P.RANDOM_WALKS_SQL),
    (P.walk_importance_neighbors, P.WALK_IMPORTANCE_NEIGHBORS_SQL),
    (P.walk_item_pairs, P.WALK_ITEM_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql, allow_empty=True)


def test_group_index_numbers_a_hot_group(spark):
    from pyspark.sql import functions as F

    from recweave.operators.walks import group_index

    # One group with most rows, spread over several range partitions.
    rows = [("hot", i) for i in range(5000)] + [(f"g{j}", i) for j in range(20) for i in range(j + 1)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    got = group_index(df, "g", "v").groupBy("g").agg(
        F.min("idx").alias("lo"), F.max("idx").alias("hi"), F.count("*").alias("n"), F.sum(F.col("idx") - F.col("v")).alias("d")
    )
    for r in got.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == 0
