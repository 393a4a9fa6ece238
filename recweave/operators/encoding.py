"""Text vectors from an encoder that the caller supplies."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]


def letter_shares(texts: list[str]) -> np.ndarray:
    """Share of each letter a to z among all such letters of a text, case ignored; zeros without any."""
    counts = np.array([np.bincount(np.frombuffer(t.encode().lower(), np.uint8), minlength=256)[97:123] for t in texts])
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def encode_texts(texts: DataFrame, encoder: Encoder, out: str) -> DataFrame:
    """Write ``id`` and ``text_vector`` for every row of ``texts`` (id, text) to ``out`` and read them back.

    ``encoder`` turns a list of texts into as many vectors; it is sent to the
    workers and called once per batch. The job fails if any two vectors differ
    in width, within a batch or across the table.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = [np.asarray(v, np.float32) for v in encoder(batch["text"].tolist())]
                yield pd.DataFrame({"id": batch["id"], "text_vector": vectors})

    texts.mapInPandas(encode, "id string, text_vector array<float>").write.mode("errorifexists").parquet(out)
    vectors = texts.sparkSession.read.parquet(out)
    least, most = vectors.agg(F.min(F.size("text_vector")), F.max(F.size("text_vector"))).first()
    if least != most:
        raise ValueError(f"the encoder gave vectors of {least} to {most} values")
    return vectors
