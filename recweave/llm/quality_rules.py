"""Rule-based quality filter: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.text import let, read_documents

# Frequent function words of English, French, German and Spanish prose.
STOP_WORDS = (
    "a and in of on that the to with "
    "de des est et la le les que un une "
    "das der die ein und von zu "
    "del el en los se y"
).split()


class Rule(NamedTuple):
    """Keep a text only while ``measure`` lies between ``low`` and ``high`` (None: open)."""

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", None, 0.25),
    Rule("stop_words", "stop_word_share", 0.01, None),
    Rule("repeated_lines", "dup_line_share", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, k: F.coalesce(x["h"] == F.get(ordered, k - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(ordered, k + 1)["h"], F.lit(False)),
        )
        return let(
            F.sort_array(F.transform(repeated, lambda x: x["i"])),
            lambda starts: F.aggregate(
                F.transform(starts, lambda s, k: F.coalesce(F.least(F.get(starts, k + 1) - s, F.lit(3)), F.lit(3))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    return let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w["h"])) == F.size(w), F.lit(0)).otherwise(
            let(F.sort_array(w), covered)
        ),
    )


def _measures(text: Column) -> Column:
    """All counts of one text as an array of one struct."""

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\x09-\\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            let(lines, F.size).cast("long").alias("n_lines_used"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    words = F.filter(F.split(text, "[ \\x09-\\x0D]+"), lambda w: w != "")
    return F.transform(F.array(words), counts)


RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines_used"),
}


def _passes(rule: Rule) -> Column:
    above, below = RATIOS[rule.measure]
    ratio = F.col(above) / F.greatest(F.col(below), F.lit(1))
    return (F.lit(True) if rule.low is None else ratio >= rule.low) & (
        F.lit(True) if rule.high is None else ratio <= rule.high
    )


def quality_rules(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Counts and verdict of every text, in one projection without user functions or shuffles.

    A text fails the base rules with fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of its words stand in repeated three-word windows. ``kept``
    also asks for every rule of the table; ``failed_rules`` names those that it breaks. Null and
    empty texts have no words and fail. Repeated rows each get their own row; other columns are
    left out, so their names cannot clash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.inline(_measures(text)))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    failed = F.array_compact(F.array(*[F.when(~_passes(r), F.lit(r.name)) for r in rules]))
    return counted.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed_rules"),
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule verdicts of the whole ``documents`` table."""
    return quality_rules(read_documents(spark, folder))
