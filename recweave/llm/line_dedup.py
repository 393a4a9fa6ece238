"""Removal of lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.text import SPACES, ascii_lower, let, read_documents, wide_hash


def _line_keys(text: Column, min_chars: int) -> Column:
    """Position and 128-bit hash of each line's normalised form; shorter forms have no entry."""
    keys = F.transform(F.split(text, "\n"), lambda line: ascii_lower(F.btrim(line, F.lit(SPACES))))
    hashed = F.transform(
        keys,
        lambda key, i: F.when(
            F.char_length(key) >= min_chars, F.struct(i.alias("pos"), *wide_hash("h1", "h2", key))
        ),
    )
    return F.array_compact(hashed)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted positions ``dropped``: the runs between them, put together."""
    runs = let(
        F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines))),
        lambda bounds: F.transform(
            F.sequence(F.lit(0), F.size(bounds) - 2),
            lambda k: F.slice(lines, F.get(bounds, k) + 2, F.get(bounds, k + 1) - F.get(bounds, k) - 1),
        ),
    )
    return F.flatten(runs)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text_col: str = "text") -> DataFrame:
    """``docs`` with every line removed whose normalised form stands in ``min_docs`` documents or more.

    The form of a line is the line without white space at its ends and with A-Z in lower case;
    forms of fewer than ``min_chars`` characters always stay. Kept lines stay as they were, in
    their order. Only hashes and positions are grouped and joined; the texts are shuffled once.
    A line that most documents share is counted before the shuffle, and the join's frequent side
    holds it once.

    A null or empty text is one empty line. Each row counts as a document, and repeated rows get
    equal results. Adds ``n_lines`` (before) and ``n_dropped``; columns of these names are
    replaced, all others kept.
    """
    source = docs.withColumn("__text", F.coalesce(F.col(text_col), F.lit(""))).withColumns(
        dict(zip(("__k1", "__k2"), wide_hash("", "", F.col("__text")), strict=True))
    )
    keyed = source.select("__k1", "__k2", _line_keys(F.col("__text"), min_chars).alias("keys"))
    # Tables of their own, so that adaptive execution can split the joins at a frequent line or text.
    frequent = (
        keyed.select(F.explode(F.array_distinct(F.transform("keys", lambda x: F.struct(x["h1"], x["h2"])))).alias("h"))
        .groupBy(F.col("h.h1").alias("h1"), F.col("h.h2").alias("h2"))
        .count()
        .where(F.col("count") >= min_docs)
        .select("h1", "h2")
        .checkpoint()
    )
    dropped = (
        keyed.select("__k1", "__k2", F.inline("keys"))
        .join(frequent, ["h1", "h2"])
        .groupBy("__k1", "__k2")
        .agg(F.sort_array(F.collect_set("pos")).alias("__dropped"))
        .checkpoint()
    )
    lines = F.split(F.col("__text"), "\n")
    cleaned = let(lines, lambda x: F.array_join(_without(x, F.col("__dropped")), "\n"))
    return (
        source.join(dropped, ["__k1", "__k2"], "left")
        .withColumns(
            {
                text_col: F.when(F.col("__dropped").isNull(), F.col("__text")).otherwise(cleaned),
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
            }
        )
        .drop("__text", "__k1", "__k2", "__dropped")
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what stays of every document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )
