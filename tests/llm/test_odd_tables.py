"""Tables without rows, without texts, and with clashing names, through the learned score, the tokens and the whole pipeline."""

import os

import pytest

import corpus_pipeline
from recweave.llm.piece_tokens import decode_pieces, encode_pieces
from recweave.llm.quality_model import document_quality_scores
from tests.llm.rows import tokenizer

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def folder(spark, path, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return os.fspath(path)


@pytest.mark.parametrize("labels", [[], [(1, 1, 0), (2, 0, 0), (3, None, None)]])
def test_no_documents(spark, tmp_path, labels):
    path = folder(spark, tmp_path / "tables", [], labels)
    assert document_quality_scores(spark, path).count() == 0
    assert corpus_pipeline.run(spark, path).count() == 0


def test_labels_of_other_documents_and_null_texts(spark, tmp_path):
    path = folder(spark, tmp_path / "tables", [(i, None, None, None, None) for i in range(4)], [(77, 1, 0)])
    assert [r.predicted for r in document_quality_scores(spark, path).collect()] == [1] * 4
    pieces = corpus_pipeline.run(spark, path).collect()
    # Texts without words are near duplicates of each other; the one that stays is its end id alone.
    assert [(r.doc_id, r.length) for r in pieces] == [(0, 1)]


def test_pieces_replace_a_column_of_their_name(spark):
    docs = spark.createDataFrame([(1, "two words", "old")], "doc_id long, text string, ids string")
    encoded = encode_pieces(docs, tokenizer("piece_bpe_32k.model"))
    assert encoded.columns.count("ids") == 1 and encoded.first()["ids"][-1] == 2
    assert decode_pieces(encoded, tokenizer("piece_bpe_32k.model")).first()["text"] == "two words"
