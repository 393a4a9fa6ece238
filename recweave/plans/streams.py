"""Streaming jobs over the interaction log and editor sessions, each run to
the end of the data that has arrived and read back from its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.session import run_folder
from recweave.sources.schemas import schema_of
from recweave.streaming import jobs as J


def interaction_stream_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the interaction log into a deduplicated Parquet table with a quarantine for untimed events."""
    base = run_folder(spark, "interaction_ingest", out)
    J.ingest_interactions(J.table_stream(spark, folder, "interactions"), f"{base}/table", f"{base}/quarantine", f"{base}/_checkpoint")
    schema = schema_of("interactions").add("event_ts", "timestamp")
    return spark.read.schema(schema).parquet(f"{base}/table").select(schema.names)


INTERACTION_STREAM_INGEST_SQL = """
SELECT DISTINCT ON (interaction_id) *, to_timestamp(event_time) AS event_ts FROM interactions WHERE event_time IS NOT NULL
"""


def sliding_trend_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Item counts over sliding seven-day windows advancing one day, from the streamed log."""
    base = run_folder(spark, "sliding_trends", out)
    J.sliding_trend_counts(J.table_stream(spark, folder, "interactions"), f"{base}/trends", f"{base}/_checkpoint")
    return spark.read.parquet(J.latest_snapshot(spark, f"{base}/trends/counts"))


SLIDING_TREND_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT interaction_id, item_id, event_time FROM interactions WHERE event_time IS NOT NULL),
w AS (SELECT item_id, (floor(event_time / 86400) - k) * 86400 AS ws FROM e, range(0, 7) r(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 604800) AS window_end, item_id, count(*) AS interaction_count
FROM w GROUP BY ALL
"""


def cooccurrence_graph_stream_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The co-occurrence graph kept current from streamed session rows, read from the last snapshot."""
    base = run_folder(spark, "graph_refresh", out)
    J.refresh_cooccurrence(J.table_stream(spark, folder, "session_items"), f"{base}/graph", f"{base}/_checkpoint")
    snap = J.latest_snapshot(spark, f"{base}/graph", "members/_SUCCESS")
    if snap is None:
        return spark.createDataFrame(
            [], "src string, dst string, shared long, src_sessions long, dst_sessions long, jaccard double"
        )
    return J.graph_from_snapshot(spark, snap)


COOCCURRENCE_GRAPH_STREAM_REFRESH_SQL = """
WITH m AS (SELECT DISTINCT session_id AS g, item_id AS item FROM session_items WHERE item_id IS NOT NULL),
n AS (SELECT item, count(*) AS n FROM m GROUP BY item),
pc AS (SELECT a.item AS src, b.item AS dst, count(*) AS shared FROM m a JOIN m b ON a.g = b.g AND a.item < b.item GROUP BY ALL)
SELECT src, dst, shared, ns.n AS src_sessions, nd.n AS dst_sessions, shared / (ns.n + nd.n - shared) AS jaccard
FROM pc JOIN n ns ON ns.item = src JOIN n nd ON nd.item = dst
"""
