"""From raw documents to packed training sequences: score, clean, de-duplicate and pack."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.line_dedup import drop_common_lines
from recweave.llm.packing import pack_documents
from recweave.llm.quality_model import read_training_labels, score_quality, train_quality_model
from recweave.llm.repeated_passages import remove_repeated_passages
from recweave.llm.simhash import near_duplicates
from recweave.llm.text import read_documents
from recweave.session import run_folder

MIN_QUALITY = 0.3


def _documents(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with ``n_chars`` brought up to the new text."""
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast("long"))
    return changed.select(*columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned quality score accepts."""
    model = train_quality_model(docs, read_training_labels(spark, folder), MIN_QUALITY)
    return score_quality(docs, model).where(F.col("score") >= MIN_QUALITY).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return _documents(drop_common_lines(docs), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    A row that the table holds several times stays once, and so does each text without an id.
    """
    first = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").count().checkpoint()
    once = docs.join(first.where("count = 1").hint("merge"), "doc_id", "left_semi").select(*docs.columns)
    often = docs.join(first.where("count > 1").hint("merge"), "doc_id", "left_semi").select(*docs.columns)
    return once.unionByName(often.unionByName(docs.where("doc_id is null")).dropDuplicates(["doc_id", "text"]))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that also stand elsewhere."""
    return _documents(remove_repeated_passages(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all remaining documents in sequences of 2,048 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_each),
    ("suffix-array dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and read again."""
    docs, out = read_documents(spark, sf_dir), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
