"""Random-walk jobs over the film-rating graph: walks, importance neighbours
and positive pairs for item-to-item training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.operators import walks as K
from recweave.sources.tables import Tables


def rating_edges(t: Tables) -> DataFrame:
    """Distinct (user, film) rating edges of catalogued films."""
    return t.ratings.join(t.movies.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id").distinct()


def film_walks(t: Tables) -> DataFrame:
    return K.item_user_walks(rating_edges(t), "user_id", "movie_id", 10, 2, 0.5, 42)


def random_walks(spark: SparkSession, folder: str) -> DataFrame:
    """Ten repeatable film-user-film walks of up to two steps from every rated film."""
    w = film_walks(Tables(spark, folder))
    return w.select(
        F.col("start").alias("start_movie_id"), F.col("walk").cast("int"), F.col("step").cast("int"),
        F.col("via").alias("via_user_id"), F.col("node").alias("movie_id"),
    )


WALK_SQL = """
WITH e AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IN (SELECT movie_id FROM movies)),
uf AS (SELECT movie_id AS node, user_id AS nbr, row_number() OVER (PARTITION BY movie_id ORDER BY user_id) - 1 AS idx,
              count(*) OVER (PARTITION BY movie_id) AS deg FROM e),
fu AS (SELECT user_id AS node, movie_id AS nbr, row_number() OVER (PARTITION BY user_id ORDER BY movie_id) - 1 AS idx,
              count(*) OVER (PARTITION BY user_id) AS deg FROM e),
w0 AS (SELECT s.movie_id AS s, w.walk FROM (SELECT DISTINCT movie_id FROM e) s, range(1, 11) w(walk))
"""


def _u(*keys):
    inner = " || ':' || ".join(keys)
    return f"(CAST(('0x' || substr(md5('42:' || {inner}), 1, 13)) AS BIGINT) / 4503599627370496.0)"


def _step_sql(prev: str, name: str, t: int, wkey: str, cur: str) -> str:
    return f"""{name} AS (
  SELECT p.s, p.walk, {t} AS step, uf.nbr AS via, fu.nbr AS node
  FROM {prev} p JOIN uf ON uf.node = p.{cur} AND uf.idx = floor({_u('p.s', wkey, f"'{t}'", "'u'")} * uf.deg)
  JOIN fu ON fu.node = uf.nbr AND fu.idx = floor({_u('p.s', wkey, f"'{t}'", "'i'")} * fu.deg))"""


RANDOM_WALKS_BODY = (
    WALK_SQL
    + ",\n" + _step_sql("w0", "st1", 1, "p.walk", "s")
    + ",\n" + "w1 AS (SELECT * FROM st1 p WHERE " + _u("p.s", "p.walk", "'2'", "'stop'") + " >= 0.5)"
    + ",\n" + _step_sql("w1", "st2", 2, "p.walk", "node")
    + ",\nwalks AS (SELECT * FROM st1 UNION ALL SELECT * FROM st2)\n"
)

RANDOM_WALKS_SQL = RANDOM_WALKS_BODY + """
SELECT s AS start_movie_id, CAST(walk AS INTEGER) AS walk, CAST(step AS INTEGER) AS step, via AS via_user_id, node AS movie_id FROM walks
"""


def walk_importance_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's three most visited other films on its walks, weights summing to one."""
    n = K.importance_neighbors(film_walks(Tables(spark, folder)), 3)
    return n.select(
        F.col("start").alias("start_movie_id"), F.col("rank").cast("int"), F.col("node").alias("neighbor_movie_id"),
        "visits", "weight",
    )


WALK_IMPORTANCE_NEIGHBORS_SQL = RANDOM_WALKS_BODY + """,
v AS (SELECT s, node, count(*) AS visits FROM walks WHERE node <> s GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY visits DESC, node) AS rank FROM v QUALIFY rank <= 3)
SELECT s AS start_movie_id, CAST(rank AS INTEGER) AS rank, node AS neighbor_movie_id, visits,
       visits / sum(visits) OVER (PARTITION BY s) AS weight FROM t
"""


def walk_item_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive film pairs on one five-step walk from every rated film."""
    w = K.item_user_walks(rating_edges(Tables(spark, folder)), "user_id", "movie_id", 1, 5, 0.0, 42, walk_key="pair", stopping=False)
    return w.select(
        F.col("start").alias("start_movie_id"), F.col("step").cast("int"),
        F.col("src").alias("src_movie_id"), F.col("node").alias("dst_movie_id"),
    )


WALK_ITEM_PAIRS_SQL = (
    WALK_SQL.replace("range(1, 11)", "range(1, 2)")
    + ",\n" + _step_sql("w0", "p1", 1, "'pair'", "s").replace("SELECT p.s, p.walk", "SELECT p.s, p.walk, p.s AS src")
    + ",\n" + ",\n".join(
        _step_sql(f"p{t - 1}", f"p{t}", t, "'pair'", "node").replace("SELECT p.s, p.walk", "SELECT p.s, p.walk, p.node AS src")
        for t in range(2, 6)
    )
    + "\nSELECT s AS start_movie_id, CAST(step AS INTEGER) AS step, src AS src_movie_id, node AS dst_movie_id FROM ("
    + " UNION ALL ".join(f"SELECT s, step, src, node FROM p{t}" for t in range(1, 6))
    + ")"
)
