import pytest
from pyspark.sql import functions as F


def test_windows_of_a_long_session_cross_blocks(spark):
    from recweave.operators import sessions as S

    # One session holds nearly all rows; blocks of 7 positions cut it many times.
    rows = [("long", f"i{j % 11}", j, j) for j in range(60)] + [("short", "a", 0, 0), ("short", "b", 1, 1), ("one", "a", 0, 0)]
    si = spark.createDataFrame(rows, "session_id string, item_id string, event_order int, ts long").withColumn("ts", F.timestamp_seconds("ts"))
    got = {(r.session_id, r.position): (r.context, r.target) for r in S.context_windows(si, 5, block=7).collect()}
    expected = {}
    for name in ("long", "short", "one"):
        items = [r[1] for r in rows if r[0] == name]
        expected |= {(name, p + 1): (items[max(0, p - 5) : p], items[p]) for p in range(1, len(items))}
    assert got == expected
