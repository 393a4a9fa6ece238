import pytest


def _u(*keys):
    import hashlib

    text = ":".join(str(k) for k in keys)
    return int(hashlib.md5(text.encode()).hexdigest()[:13], 16) / 2**52


def test_one_user_with_most_ratings_splits_alike(spark):
    from recweave.operators.prep import chrono_split

    # Invented ratings: one user holds nearly all rows.
    rows = [(1, i * 7 % 5000) for i in range(5000)] + [(u, t) for u in range(2, 12) for t in range(u)] + [(None, 1), (None, 2)]
    got = chrono_split(spark.createDataFrame(rows, "user long, at long"), "user", ["at"])
    assert {r.at for r in got.where("user = 1 and split = 'train'").collect()} == set(range(4000))
    assert got.where("split = 'train'").groupBy("user").count().where("user = 10").first()["count"] == 8
    assert got.count() == len(rows)


def test_draws_of_negatives_are_not_shuffled(spark, monkeypatch):
    from recweave.operators.prep import sample_negatives

    plans, frame = [], type(spark.range(1))
    store = frame.checkpoint

    def checkpoint(self, *args, **kwargs):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return store(self, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    # Made-up ratings: the first user has rated every film but one, the second two films, the third all.
    rated = spark.createDataFrame([(u, m) for u, n in ((1, 7), (2, 2), (3, 8)) for m in range(n)], "user_id long, movie_id long")
    films = spark.range(8).withColumnRenamed("id", "movie_id")
    got = sample_negatives(rated, rated, films, "user_id", "movie_id", first_round=4).collect()
    assert len(got) == 3 * (7 + 2) and {r.neg_movie_id for r in got if r.user_id == 1} == {7}
    drawing = [p for p in plans if "md5" in p]
    assert drawing and all("Exchange" not in p[: p.rindex("md5")] for p in drawing)
