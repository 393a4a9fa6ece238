"""Audit log of answered recommendations requests: why each asset was listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.functions.vectors import dot
from recweave.operators import aggregates as agg
from recweave.operators import similarity as V
from recweave.operators.clean import maybe_broadcast
from recweave.plans.fusion import ballot_fusion, valid_recommendation_requests
from recweave.session import run_folder
from recweave.sources.tables import Tables


def _clamped(score: F.Column) -> F.Column:
    return F.coalesce(F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)), F.lit(0.0))


def peer_scores_of(listed: DataFrame, inter: DataFrame) -> DataFrame:
    """``listed`` ``(userid, item_id, ...)`` with ``peer_score``: 20 x the mean rating of all other users, 0 if none.

    Only the listed items' ratings are added up, once per user and item; the
    items' totals are sums of those.
    """
    wanted = maybe_broadcast(listed.select("item_id").distinct().checkpoint(eager=True))
    own = agg.user_item_rating_totals(agg.rating_events(inter).join(wanted, "item_id", "left_semi")).checkpoint(eager=True)
    totals = own.groupBy("item_id").agg(F.sum("own_total").alias("total"), F.sum("own_n").alias("n"))
    rated = listed.join(own.withColumnRenamed("user_id", "userid"), ["userid", "item_id"], "left").join(totals, "item_id", "left")
    others = F.col("n") - F.coalesce("own_n", F.lit(0))
    mean = F.when(F.col("userid").isNotNull() & (others > 0), (F.col("total") - F.coalesce("own_total", F.lit(0.0))) / others)
    return rated.withColumn("peer_score", _clamped(20.0 * mean)).drop("own_total", "own_n", "total", "n")


def audit_entries(answers: DataFrame, valid: DataFrame, inter: DataFrame, assets: DataFrame) -> DataFrame:
    """One entry per answered ``(request_id, rank, item_id, genre)``: its source, scores and the request's strategies.

    ``source`` is 'promoted' for assets that the request asked to promote,
    else 'elected'. ``embedding_score`` is the cosine between the text vectors
    of the asset and of the request's context asset; null without either.
    """
    asked = valid.select(
        "request_id", "userid", "itemid", "promoted_items", "retriever_strategy", "ranker_strategy", F.col("requested_at").alias("as_of")
    )
    targets = agg.request_target_genre(valid, inter, assets).select("request_id", "target_genre")
    listed = peer_scores_of(answers.join(asked, "request_id").join(targets, "request_id", "left"), inter)
    text = V.usable_text_vectors(assets)
    context = asked.select("request_id", F.col("itemid").alias("cid")).join(text, "cid").select("request_id", F.col("vec").alias("_context"))
    scored = listed.join(context, "request_id", "left").join(text.withColumnRenamed("cid", "item_id"), "item_id", "left")
    promoted = F.coalesce(F.array_contains("promoted_items", F.col("item_id")), F.lit(False))
    return scored.select(
        "request_id",
        "rank",
        "item_id",
        F.when(promoted, F.lit("promoted")).otherwise(F.lit("elected")).alias("source"),
        "peer_score",
        F.when(F.col("genre") == F.col("target_genre"), F.lit(100.0)).otherwise(F.lit(0.0)).alias("genre_score"),
        dot("_context", "vec").alias("embedding_score"),
        "retriever_strategy",
        "ranker_strategy",
        "as_of",
    )


def recommendation_audit_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Answer every valid recommendations request, log each listed asset with its reasons, and return the log."""
    t = Tables(spark, folder)
    valid = valid_recommendation_requests(t.rec_requests, t.pipelines).checkpoint(eager=True)
    answers = ballot_fusion(t.rec_requests, t.pipelines, t.interactions, t.assets).checkpoint(eager=True)
    entries = audit_entries(answers, valid, t.interactions, t.assets)
    path = run_folder(spark, "recommendation_audit", out)
    entries.write.mode("errorifexists").parquet(path)
    return spark.read.schema(entries.schema).parquet(path)


# The log's entries for the answers in a view ``answers`` (request_id, rank, item_id); ``checked`` holds
# the requests with their defaults filled, ``peers`` and ``matches`` the scores of users and requests.
AUDIT_ENTRIES_SQL = """
WITH v AS (SELECT id, list_transform(text_embedding, lambda x: CAST(x AS DOUBLE)) AS vec FROM assets
           WHERE len(text_embedding) = 384 AND len(list_filter(text_embedding, lambda x: x <> 0)) > 0)
SELECT w.request_id, w.rank, w.item_id,
       CASE WHEN list_contains(r.promoted_items, w.item_id) THEN 'promoted' ELSE 'elected' END AS source,
       coalesce(least(greatest(p.score, 0), 100), 0) AS peer_score,
       CAST(coalesce(m.score, 0) AS DOUBLE) AS genre_score,
       list_cosine_similarity(c.vec, i.vec) AS embedding_score,
       k.retriever_strategy, k.ranker_strategy, r.requested_at AS as_of
FROM answers w
JOIN rec_requests r ON r.request_id = w.request_id
JOIN checked k ON k.request_id = w.request_id
LEFT JOIN peers p ON p.user_id = r.userid AND p.item_id = w.item_id
LEFT JOIN matches m ON m.request_id = w.request_id AND m.item_id = w.item_id
LEFT JOIN v c ON c.id = r.itemid
LEFT JOIN v i ON i.id = w.item_id
"""
