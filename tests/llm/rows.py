"""Small invented tables for the tests of text operators."""

import os
import random

from pyspark.sql import types as T

WORDS = "the of and a river stone walks under quiet lamp Morning Été ça straße letters counted twice by hand".split()
DOCUMENTS = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("key1", T.StringType())]
)


def prose(words: int, seed: int, lines: int = 12) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + ("\n" if i % lines == lines - 1 else " ") for i in range(words)).strip()


def sample_texts() -> list[str | None]:
    """Invented texts: prose, copies, near copies, shared lines and passages, and odd ones."""
    base, passage = prose(300, 1), prose(60, 2, 1000)
    texts = [prose(random.Random(i).randint(1, 250), i + 10) for i in range(20)]
    texts += [base, base, base + " end", base.replace("river", "lake", 1), f"{prose(40, 3)}\n{passage}", f"{passage}\n{prose(50, 4)}"]
    texts += [f"{prose(20, 50 + i)}\n  Shared NOTICE \n{prose(9, 80 + i)}" for i in range(11)]
    return [*texts, None, "", " \n\t", "x", "echo " * 400, "no-space" * 3000, "▁ a  b ", "\x00<|endoftext|> ü"]


def documents(spark, texts=None):
    """Rows with a repeated row, and a column whose name an operator also uses inside."""
    texts = sample_texts() if texts is None else texts
    rows = [(i, t, f"extra{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], DOCUMENTS).repartition(3)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
