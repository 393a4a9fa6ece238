"""Import of film-rating exports: two headered CSV files, joined under canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BAD_LINE = "_bad_line"
RATING_COLUMNS = {"userid": "bigint", "movieid": "bigint", "rating": "double", "timestamp": "bigint"}
FILM_COLUMNS = {"movieid": "bigint", "title": "string", "genres": "string"}


def read_csv_lines(spark: SparkSession, path: str, kinds: dict[str, str], required: tuple[str, ...], many_lines: bool) -> DataFrame:
    """Typed rows of a headered CSV file, with the text of each unreadable line in ``_bad_line``.

    Columns are found by their lower-cased header, in any order; one of
    ``required`` that is missing fails the job. ``many_lines`` admits line
    breaks inside quotes, for which Spark reads each file in one task.
    """
    header = [c.lower() for c in spark.read.option("header", True).option("escape", '"').csv(path).columns]
    if missing := [c for c in required if c not in header]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    schema = ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in header) + f", {BAD_LINE} string"
    return (
        spark.read.schema(schema)
        .options(header=True, escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=BAD_LINE, multiLine=many_lines)
        .csv(path)
    )


def import_film_ratings(spark: SparkSession, ratings: str, films: str, table: str, quarantine: str) -> DataFrame:
    """Write every readable rating of a listed film to ``table`` and read it back.

    Lines with a value that does not fit its column go to ``quarantine`` as
    they were, with the name of their file's kind. Repeats and null values stay.
    """
    lines = read_csv_lines(spark, ratings, RATING_COLUMNS, ("userid", "movieid", "timestamp"), many_lines=False).checkpoint()
    listed = read_csv_lines(spark, films, FILM_COLUMNS, ("movieid",), many_lines=True).checkpoint()
    bad, bad_films = (
        rows.where(F.col(BAD_LINE).isNotNull()).select(F.lit(kind).alias("kind"), F.col(BAD_LINE).alias("line"))
        for rows, kind in ((lines, "ratings"), (listed, "movies"))
    )
    bad.unionByName(bad_films).write.parquet(quarantine)
    good, known = lines.where(F.col(BAD_LINE).isNull()), listed.where(F.col(BAD_LINE).isNull())
    good.join(known, "movieid").select(
        F.col("userid").alias("user_id"), F.col("movieid").alias("item_id"), F.col("rating").alias("label"),
        F.col("timestamp").alias("time"), "title", "genres",
    ).write.parquet(table)
    return spark.read.parquet(table)
