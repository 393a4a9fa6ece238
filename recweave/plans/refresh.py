"""Recurring refresh jobs: text vectors of the catalogue, weekly retraining
batches of contributed files, and the session patterns of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recweave.operators.clean import maybe_broadcast
from recweave.operators.encoding import Encoder, encode_texts, letter_shares
from recweave.session import run_folder
from recweave.sources.tables import Tables


def catalog_text_encoding(spark: SparkSession, folder: str, encoder: Encoder = letter_shares, out: str | None = None) -> DataFrame:
    """Vectors of every asset's description and scene text by ``encoder``, written as a table."""
    scene = F.coalesce("scene_text", F.lit(""))
    text = F.when(F.col("description").isNull(), scene).otherwise(F.concat("description", F.lit("\n"), scene))
    texts = Tables(spark, folder).assets.select("id", text.alias("text"))
    return encode_texts(texts, encoder, f"{run_folder(spark, 'text_vectors', out)}/vectors")


CATALOG_TEXT_ENCODING_SQL = """
WITH t AS (SELECT id, translate(coalesce(description || chr(10), '') || coalesce(scene_text, ''),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM assets),
n AS (SELECT id, list_transform(range(97, 123), lambda c: length(t) - length(replace(t, chr(c::INTEGER), ''))) AS n FROM t)
SELECT id, CAST(list_transform(n, lambda x: x / greatest(list_sum(n), 1)) AS FLOAT[]) AS text_vector FROM n
"""


def contribution_retraining_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The newest version of every contributed file per week, one partition a week.

    Files of assets that the catalogue does not hold go to a quarantine beside
    the batches. The newest version is a running maximum, taken before rows
    move, so a file sent very often costs one row per task.
    """
    t = Tables(spark, folder)
    base = run_folder(spark, "retraining", out)
    known = maybe_broadcast(t.assets.select(F.col("id").alias("item_uuid")).distinct())
    t.contributions.join(known, "item_uuid", "left_anti").write.mode("errorifexists").parquet(f"{base}/unknown_assets")
    path = F.translate("path", "\\", "/")
    newest = (
        t.contributions.join(known, "item_uuid", "left_semi")
        .groupBy(F.date_trunc("week", "time").cast("date").alias("batch"), "item_uuid", path.alias("path"))
        .agg(F.max(F.struct("time", "user_uuid", "session_uuid")).alias("last"))
    )
    kind = F.nullif(F.lower(F.regexp_extract("path", r"\.([^./]+)\z", 1)), F.lit(""))
    batches = newest.select("batch", "item_uuid", "path", kind.alias("kind"), "last.user_uuid", "last.session_uuid", "last.time")
    batches.hint("rebalance", "batch").write.mode("errorifexists").partitionBy("batch").parquet(f"{base}/batches")
    return spark.read.schema(batches.schema).parquet(f"{base}/batches").select(*batches.columns)


CONTRIBUTION_RETRAINING_BATCHES_SQL = r"""
WITH c AS (SELECT CAST(date_trunc('week', time) AS DATE) AS batch, item_uuid, replace(path, '\', '/') AS path, user_uuid, session_uuid, time
           FROM contributions WHERE item_uuid IN (SELECT id FROM assets))
SELECT batch, item_uuid, path, nullif(lower(regexp_extract(path, '\.([^./]+)$', 1)), '') AS kind, user_uuid, session_uuid, time
FROM c QUALIFY row_number() OVER (PARTITION BY batch, item_uuid, path
  ORDER BY time DESC NULLS LAST, user_uuid DESC NULLS LAST, session_uuid DESC NULLS LAST) = 1
"""


def user_pattern_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Peak hour, mean session length and two favourite genres of every user; also written as JSON text.

    Everything is counted per user and hour, or per session and genre, before
    it is joined, so an account with very many sessions has few rows.
    """
    t = Tables(spark, folder)
    timed = F.col("duration_s") >= 0
    hours = t.sessions.where(F.col("user_id").isNotNull()).groupBy("user_id", F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(timed, F.col("duration_s"))).alias("seconds"), F.count(F.when(timed, 1)).alias("timed")
    )
    habits = hours.groupBy("user_id").agg(
        F.sum("n").alias("sessions"),
        (-F.max(F.when(F.col("hour").isNotNull(), F.struct("n", (-F.col("hour")).alias("h"))))["h"]).alias("peak_hour"),
        F.try_divide(F.sum("seconds") / 60, F.sum("timed")).alias("avg_session_min"),
    )
    genres = maybe_broadcast(t.assets.where(F.col("genre").isNotNull()).select(F.col("id").alias("item_id"), "genre").distinct())
    used = t.session_items.dropDuplicates().join(genres, "item_id").groupBy("session_id", "genre").count()
    owners = t.sessions.where(F.col("user_id").isNotNull()).select(F.col("id").alias("session_id"), "user_id").distinct()
    totals = used.join(owners, "session_id").groupBy("user_id", "genre").agg(F.sum("count").alias("n"))
    best = Window.partitionBy("user_id").orderBy(F.desc("n"), "genre")
    top = totals.withColumn("place", F.row_number().over(best)).where("place <= 2").groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "genre"))), lambda x: x["genre"]).alias("top_genres")
    )
    users = t.app_users.select(F.col("id").alias("user_id"))
    patterns = users.join(habits, "user_id", "left").join(top, "user_id", "left").select(
        "user_id", F.coalesce("sessions", F.lit(0)).alias("sessions"), "peak_hour", "avg_session_min",
        F.coalesce("top_genres", F.array().cast("array<string>")).alias("top_genres"),
    ).checkpoint()
    stored = F.to_json(F.struct("peak_hour", "avg_session_min", "top_genres"))
    patterns.select("user_id", stored.alias("session_patterns")).write.mode("errorifexists").parquet(
        f"{run_folder(spark, 'user_patterns', out)}/patterns"
    )
    return patterns


USER_PATTERN_REFRESH_SQL = """
WITH h AS (SELECT user_id, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS n FROM sessions WHERE start_time IS NOT NULL GROUP BY ALL),
p AS (SELECT user_id, hour FROM h QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, hour) = 1),
s AS (SELECT user_id, count(*) AS sessions, avg(duration_s / 60) FILTER (WHERE duration_s >= 0) AS minutes FROM sessions GROUP BY user_id),
i AS (SELECT DISTINCT * FROM session_items),
g AS (SELECT o.user_id, a.genre, count(*) AS n FROM i JOIN (SELECT DISTINCT id, user_id FROM sessions) o ON o.id = i.session_id
      JOIN (SELECT DISTINCT id, genre FROM assets WHERE genre IS NOT NULL) a ON a.id = i.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) AS place FROM g),
t AS (SELECT user_id, list(genre ORDER BY place) AS top_genres FROM r WHERE place <= 2 GROUP BY user_id)
SELECT u.id AS user_id, coalesce(s.sessions, 0) AS sessions, p.hour AS peak_hour, s.minutes AS avg_session_min,
       coalesce(t.top_genres, CAST([] AS VARCHAR[])) AS top_genres
FROM app_users u LEFT JOIN s ON s.user_id = u.id LEFT JOIN p ON p.user_id = u.id LEFT JOIN t ON t.user_id = u.id
"""
