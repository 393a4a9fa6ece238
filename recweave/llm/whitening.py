"""Principal components of a large table of vectors, and the vectors whitened by them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Numbers of one block of rows, the unit that a product reads, and of one task.
BLOCK_NUMBERS = 500_000
TASK_NUMBERS = 1_000_000
CONVERGED = 1e-14
NOTHING = 1e-12
# Larger entries have no exact sums in 64 bits.
LARGEST = 2.0**25


class Whitening(NamedTuple):
    """What a fit knows: ``ways`` holds a unit eigenvector per column, by falling ``variances``."""

    n: int
    sums: np.ndarray
    ways: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum(blocks: DataFrame, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``product`` of every block of centred rows, added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, width in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                part = product(np.frombuffer(rows).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"part": pa.array([total], pa.list_(pa.float64()))})

    parts = blocks.mapInArrow(run, "part array<double>")
    return np.array(parts.agg(vector_to_array(Summarizer.sum(array_to_vector("part")))).first()[0])


def _orthogonal(way: np.ndarray, known: np.ndarray) -> np.ndarray:
    """``way`` without its share in the orthonormal columns ``known``; the second pass removes rounding."""
    for _ in range(2):
        way = way - known @ (known.T @ way)
    return way


def bidiagonalise(blocks: DataFrame, width: int, total: float, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The first right singular vectors (columns) and singular values of the centred rows X.

    Golub-Kahan-Lanczos: Xv gives the next left vector u, Xᵀu the next right vector v, each made
    orthogonal to all before it; the factors between them form a small matrix with two diagonals,
    whose singular values approach those of X. A left vector is as long as the table. It is always
    a combination Xp of the columns, so only ``p`` is kept, and its entries are worked out anew
    where the rows lie. Ends when the wanted vectors have converged or no direction is left.
    """
    draw = np.random.default_rng(width)
    right, left, back = (np.zeros((width, 0)) for _ in range(3))
    upper = np.zeros((0, 0))
    way, link = draw.standard_normal(width), 0.0
    way /= np.linalg.norm(way)
    scale = np.sqrt(total)
    while True:
        step = right.shape[1]
        right = np.column_stack([right, way])

        def forward(x: np.ndarray, way=way, left=left) -> np.ndarray:
            u = x @ way
            return np.append((x @ left).T @ u, u @ u)

        found = _sum(blocks, forward)
        p = way - left @ found[:-1]
        length = np.sqrt(max(found[-1] - found[:-1] @ found[:-1], 0.0))
        next_back = np.zeros(width)
        if length > NOTHING * scale:
            p /= length

            def backward(x: np.ndarray, p=p, left=left) -> np.ndarray:
                u = x @ p
                return np.concatenate([x.T @ u, (x @ left).T @ u, [u @ u]])

            found = _sum(blocks, backward)
            spare = found[width:-1]
            norm = np.sqrt(found[-1] - spare @ spare)
            p, next_back, length = (p - left @ spare) / norm, (found[:width] - back @ spare) / norm, length * norm
        else:
            p, length = np.zeros(width), 0.0
        left, back = np.column_stack([left, p]), np.column_stack([back, next_back])
        upper = np.pad(upper, ((0, 1), (0, 1)))
        upper[step, step] = length
        if step:
            upper[step - 1, step] = link
        way = _orthogonal(next_back, right)
        link = float(np.linalg.norm(way))
        u, values, v = np.linalg.svd(upper)
        done = step + 1 >= components and (link * np.abs(u[-1, :components]) <= CONVERGED * scale).all()
        if step + 1 == width or (done and link > NOTHING * scale) or values @ values >= total * (1 - CONVERGED):
            return right @ v[:components].T, values[:components]
        if link <= NOTHING * scale:
            # The rows hold nothing beyond the directions so far that this start can reach.
            way, link = _orthogonal(draw.standard_normal(width), right), 0.0
        way /= np.linalg.norm(way)


def whole_vectors(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Id (as ``id``) and ``x``, the vector in whole numbers: ``floor(scale * c) + shift`` for each entry c.

    Left out are vectors that are null or empty, hold a null, an entry that is not finite or one of
    2^25 or more, or have another length than most vectors.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    sound = rows.where(F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)) & (F.size("v") > 0))
    usual = sound.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    exact = F.transform("v", lambda c: F.floor(scale * c.cast("double")) + F.lit(shift).cast("long"))
    return sound.where(F.size("v") == (usual["size"] if usual else 0)).select("id", exact.alias("x"))


def fit_whitening(rows: DataFrame, components: int = 16) -> Whitening | None:
    """Principal components of the different vectors ``x``, which hold whole numbers; None without rows.

    Equal vectors count once. Sums are exact and every row is centred before it is multiplied, so
    a large common offset costs no precision. Directions without variance are no components.
    """
    different = rows.select("x").distinct().checkpoint()
    sums = different.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()
    if not sums:
        return None
    n, offset, width = sums[0][2], np.array([s[1] for s in sums], np.int64), len(sums)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (n * _rows(batch.column(0)) - offset) / n
            size = max(1, BLOCK_NUMBERS // width)
            blocks = [rows[i : i + size].tobytes() for i in range(0, len(rows), size)]
            yield pa.record_batch({"rows": pa.array(blocks, pa.binary()), "width": pa.array([width] * len(blocks), pa.int32())})

    # Every step runs twice over the blocks, so tasks hold enough rows to be worth their start.
    tasks = max(1, n * width // TASK_NUMBERS)
    blocks = different.coalesce(tasks).mapInArrow(centre, "rows binary, width int").persist()
    total = _sum(blocks, lambda x: np.array([(x * x).sum()]))[0]
    ways, lengths = np.zeros((width, 0)), np.zeros(0)
    error = 0.0
    if total > 0:
        ways, lengths = bidiagonalise(blocks, width, total, min(components, width))
        some = lengths**2 > NOTHING * total
        ways, lengths = ways[:, some], lengths[some]
        white = ways / lengths
        error = float(np.abs(_sum(blocks, lambda x: ((x @ white).T @ (x @ white)).ravel()) - np.eye(len(lengths)).ravel()).max())
    blocks.unpersist()
    return Whitening(n, offset, ways, lengths**2 / n, total / n, error)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Every row's ``id`` with its ``whitened`` value for each ``component`` (from 1).

    ``deviation`` is the exact squared distance of n·x from the sums of all n fitted vectors, null
    if it needs more than 64 bits.
    """
    count = len(model.variances)
    white = model.ways / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = model.n * _rows(batch.column(1)) - model.sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            each = np.repeat(np.arange(len(batch)), count)
            yield pa.record_batch({
                "id": batch.column(0).take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                "deviation": pa.array((apart * apart).sum(1)[each], mask=~fits[each]),
                "whitened": pa.array((apart / model.n @ white).ravel()),
            })

    return rows.select("id", "x").mapInArrow(
        project, f"id {rows.schema['id'].dataType.simpleString()}, component int, deviation long, whitened double"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``embeddings`` table, whitened by its first 16 components."""
    rows = whole_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    model = fit_whitening(rows) or Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 1.0, 0.0)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return whiten(rows, model).select(
        F.col("id").alias("vec_id"), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
