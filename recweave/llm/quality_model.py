"""A text quality score learned from preference pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.text import UPPER, read_documents

# Texts of like strength are tallied together in a fit: so many bins from -REACH to REACH.
BINS = 256
REACH = 16.0
STEPS = 12
LETTERS = UPPER.encode()
SIGNS = b"!#$%&*+<=>@[]\\^_{|}~"
ODD_SHARE = 0.2


def _share(line: bytes, removed: bytes) -> float:
    return 1 - len(line.translate(None, removed)) / len(line)


def text_features(text: str | None) -> list[float]:
    """Shape of a text: size, word variety and repetition, and how much of it looks like noise.

    The shares of characters that stand in shouting, sign-ridden or repetitive lines catch a bad
    passage inside an otherwise good text. No word or language is named.
    """
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * 14
    size = len(data)
    lines = [line for line in data.split(b"\n") if line]
    shouted = signed = repeated = longest = 0.0
    for line in lines:
        own = line.split()
        weight = len(line) / size
        upper, signs = _share(line, LETTERS), _share(line, SIGNS)
        same = sum(map(eq, own, own[1:])) / max(len(own) - 1, 1)
        shouted += weight * (upper > ODD_SHARE)
        signed += weight * (signs > ODD_SHARE / 4)
        repeated += weight * (same > ODD_SHARE)
        longest = max(longest, same * min(len(own), 20) / 20)
    distinct = len(set(words)) / n
    return [
        np.log1p(n), np.log1p(n) ** 2 / 10, sum(map(len, words)) / n / 10, distinct, distinct**2,
        _share(data, LETTERS), _share(data, SIGNS), _share(data, b"0123456789"), 1 - len(set(lines)) / max(len(lines), 1),
        sum(map(eq, words, words[1:])) / n, shouted, signed, repeated, longest,
    ]


class Ranker(NamedTuple):
    """Linear document strength; ``cut`` is the strength at the chosen quantile."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that reach ``threshold`` where the strength reaches ``cut``."""
        strength = ((features - self.mean) / self.scale) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(strength, -30, 30)) * (1 / self.threshold - 1))


def _tally(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per kind (bad, good) and bin of strength: number of rows, sum of strengths, sums of ``x`` and of its products."""
    strength = x @ weights
    place = np.clip((strength + REACH) * (BINS / 2 / REACH), 0, BINS - 1).astype(np.int64) + BINS * good.astype(np.int64)
    products = (x[:, :, None] * x[:, None, :]).reshape(len(x), x.shape[1] ** 2)
    columns = np.column_stack([np.ones(len(x)), strength, x, products])
    total = np.zeros((2 * BINS, columns.shape[1]))
    np.add.at(total, place, columns)
    return total


def _fit_weights(tally: Callable[[np.ndarray], np.ndarray], width: int, ridge: float) -> np.ndarray:
    """Newton steps on the mean logistic loss over every pair of a good and a bad text.

    ``tally`` sums up all rows for given weights. The chance of each pair is taken at the mean
    strengths of its two bins, so all pairs count and only the bins are compared.
    """
    weights = np.zeros(width)
    for _ in range(STEPS):
        bad, good = tally(weights).reshape(2, BINS, -1)
        bad, good = bad[bad[:, 0] > 0], good[good[:, 0] > 0]
        gap = (good[:, 1] / good[:, 0])[:, None] - (bad[:, 1] / bad[:, 0])[None, :]
        lost = 1 / (1 + np.exp(np.clip(gap, -30, 30)))
        pairs = good[:, 0].sum() * bad[:, 0].sum()
        xg, xb = good[:, 2 : 2 + width], bad[:, 2 : 2 + width]
        slope = ((lost @ bad[:, 0]) @ xg - (good[:, 0] @ lost) @ xb) / pairs - ridge * weights
        bent = lost * (1 - lost)
        crossed = xg.T @ bent @ xb
        own = (bent @ bad[:, 0]) @ good[:, 2 + width :] + (good[:, 0] @ bent) @ bad[:, 2 + width :]
        bend = (own.reshape(width, width) - crossed - crossed.T) / pairs + ridge * np.eye(width)
        move = np.linalg.solve(bend, slope)
        weights += move
        if np.abs(move).max() < 1e-6:
            break
    return weights


def _passes_all(width: int, threshold: float) -> Ranker:
    return Ranker(np.zeros(width), np.ones(width), np.zeros(width), -1.0, threshold)


def fit_ranker(features: np.ndarray, good: np.ndarray, threshold: float = 0.3, ridge: float = 1e-3) -> Ranker:
    """Bradley-Terry fit: a good text should beat a bad one with the logistic chance of their difference.

    Every good text meets every bad one. The score threshold is put at the quantile of strengths
    below which the share of bad labels lies. With labels of one kind only, all weights are zero
    and every text scores above the threshold. This fits rows in memory; ``train_quality_model``
    does the same over a table.
    """
    good = good.astype(bool)
    if good.all() or not good.any():
        return _passes_all(features.shape[1], threshold)
    mean, scale = features.mean(0), features.std(0) + 1e-6
    x = (features - mean) / scale
    weights = _fit_weights(lambda w: _tally(x, good, w), x.shape[1], ridge)
    return Ranker(mean, scale, weights, float(np.quantile(x @ weights, 1 - good.mean())), threshold)


def _features(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with the text replaced by its features."""
    at = docs.columns.index(text_col)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([text_features(t) for t in batch.column(at).to_pylist()], pa.list_(pa.float64()))
            yield batch.set_column(at, text_col, made)

    kinds = ", ".join(
        f"`{f.name}` {'array<double>' if f.name == text_col else f.dataType.simpleString()}" for f in docs.schema
    )
    return docs.mapInArrow(measure, kinds)


def _sums(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``measure`` of features and labels, summed over all ``rows``; each task sends one small table."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                features = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
                total = total + measure(features, batch.column(1).to_numpy(zero_copy_only=False))
        if np.ndim(total):
            at = np.nonzero(total.any(axis=1))[0]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at].tolist(), pa.list_(pa.float64()))], ["at", "sums"])

    parts = rows.mapInArrow(add, "at long, sums array<double>").toArrow()
    sums = parts.column("sums").combine_chunks().flatten().to_numpy().reshape(len(parts), -1)
    places = parts.column("at").to_numpy()
    total = np.zeros((2 * BINS, sums.shape[1]))
    order = np.lexsort((*sums.T[:2], places))
    np.add.at(total, places[order], sums[order])
    return total


def train_quality_model(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, ridge: float = 1e-3, id_col: str = "doc_id", text_col: str = "text"
) -> Ranker:
    """A ranker from all ``labels`` (id, ``quality`` 0 or 1) and their texts, fitted as in ``fit_ranker``.

    The texts are measured where they lie; only features are joined to the labels. Rows without an
    id or a label are left out; without any labelled text, the model lets every text pass.
    """
    width = len(text_features(""))
    known = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull()).select(id_col, (F.col("quality") != 0).alias("good"))
    rows = _features(docs.select(id_col, text_col), text_col).join(known.hint("merge"), id_col).select(F.col(text_col).alias("x"), "good").checkpoint()
    n, n_good = rows.agg(F.count("*"), F.count_if("good")).first()
    if n_good in (0, n):
        return _passes_all(width, threshold)
    mean = _sums(rows, lambda f, g: f.sum(0, keepdims=True))[0] / n
    scale = np.sqrt(_sums(rows, lambda f, g: ((f - mean) ** 2).sum(0, keepdims=True))[0] / n) + 1e-6
    weights = _fit_weights(lambda w: _sums(rows, lambda f, g: _tally((f - mean) / scale, g, w)), width, ridge)
    factors = F.array(*[F.lit(float(v)) for v in weights / scale])
    strength = F.aggregate(F.zip_with("x", factors, lambda a, b: a * b), F.lit(-float(mean / scale @ weights)), lambda total, v: total + v)
    ranked = rows.select(strength.alias("strength"))
    below = ranked.agg(F.percentile_approx("strength", 1 - n_good / n, 100_000)).first()[0]
    above = ranked.where(F.col("strength") > below).agg(F.min("strength")).first()[0]
    return Ranker(mean, scale, weights, below if above is None else (below + above) / 2, threshold)


def score_quality(docs: DataFrame, model: Ranker, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``score`` column from 0 to 1 (replacing one of that name).

    Every row is scored from its whole text alone; null and empty texts are texts without words.
    """
    source = docs.drop("score")
    at, names = source.columns.index(text_col), [*source.columns, "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(t) for t in batch.column(at).to_pylist()], float)
            scores = model.scores(features) if len(features) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    return source.mapInArrow(score, f"{kinds}, score double")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out())


def document_quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, from labels of the documents that are not held out."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = train_quality_model(docs, read_training_labels(spark, folder), threshold)
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
