import pytest

from recweave.operators.encoding import encode_texts


def test_encoder_of_uneven_width_fails(spark, tmp_path):
    texts = spark.createDataFrame([("a", "x"), ("b", "xyz")], "id string, text string")
    with pytest.raises(ValueError, match="1 to 3"):
        encode_texts(texts, lambda batch: [[1.0] * len(t) for t in batch], str(tmp_path / "vectors"))
