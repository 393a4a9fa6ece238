import pytest

from recweave.sources.film_csv import import_film_ratings


def test_bad_lines_and_odd_text(spark, tmp_path):
    # Made-up exports with an unreadable line, quotes, a line break and another header case.
    (tmp_path / "r.csv").write_text('USERID,movieId,rating,timestamp\n1,7,4.5,100\nn/a,7,good,soon\n2,7,,\n3,9,1.0,5\n')
    (tmp_path / "m.csv").write_text('movieId,title,genres\n7," A ""b"", \\\nc",Drama|War\n8,x,\n')
    out = import_film_ratings(spark, f"{tmp_path}/r.csv", f"{tmp_path}/m.csv", f"{tmp_path}/t", f"{tmp_path}/q")
    title = ' A "b", \\\nc'
    assert sorted(tuple(r) for r in out.collect()) == [(1, 7, 4.5, 100, title, "Drama|War"), (2, 7, None, None, title, "Drama|War")]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/q").collect()] == [("ratings", "n/a,7,good,soon")]


def test_missing_time_column_fails(spark, tmp_path):
    (tmp_path / "r.csv").write_text("userId,movieId,rating\n1,7,4.5\n")
    (tmp_path / "m.csv").write_text("movieId,title,genres\n7,a,b\n")
    with pytest.raises(ValueError, match="timestamp"):
        import_film_ratings(spark, f"{tmp_path}/r.csv", f"{tmp_path}/m.csv", f"{tmp_path}/t", f"{tmp_path}/q")
