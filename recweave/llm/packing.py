"""Packing of tokenised examples into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.text import read_documents

END_ID = 1
GROUP_ROWS = 50_000
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


def document_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token pieces of every text: full ones of ``max_tokens`` ids, then the rest.

    Ids are the word tokenizer's, then the end id 1, so a null or empty text is one piece of one
    id. ``start`` counts the text's ids before the piece, ``ids_crc32`` covers its ids as
    little-endian 32-bit numbers. Other columns are left out.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from recweave.llm.word_tokens import word_ids

        table = word_ids(tokenizer_path)
        for batch in batches:
            owner, rows = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = table.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, max_tokens):
                    piece = ids[4 * start : 4 * (start + max_tokens)]
                    owner.append(i)
                    rows.append((start, len(piece) // 4, zlib.crc32(piece), total))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 4
            names = [id_col, "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), *columns], names)

    source = docs.select(F.col(id_col), F.col(text_col))
    return source.mapInArrow(cut, f"`{id_col}` {source.schema[0].dataType.simpleString()}, {PIECES}")


def fill_bins(sizes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin number of each item, and its place in the bin.

    ``sizes`` has one row per item and one column per limit. One bin is open at a time. It takes,
    among the items that fit, the one with the largest dot product of its size and the room left,
    both as shares of the limits; equal products go to the larger first size, then the earlier
    item. The bin closes when nothing fits. Equal sizes are one class, so a choice costs as much
    as there are different sizes, however many items there are.
    """
    if (sizes > limits).any():
        raise ValueError("an item is larger than a limit")
    order = np.lexsort(sizes.T[::-1])[::-1]
    classes, first, left = np.unique(-sizes[order], axis=0, return_index=True, return_counts=True)
    classes, taken = -classes, np.zeros(len(first), np.int64)
    members = np.lexsort((np.arange(len(sizes)), *(-sizes).T[::-1]))
    shares = classes / limits
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    room, number, place = limits.astype(np.int64).copy(), 0, 0
    for _ in range(len(sizes)):
        fits = (left > 0) & (classes <= room).all(axis=1)
        if not fits.any():
            room, number, place = limits.astype(np.int64).copy(), number + 1, 0
            fits = left > 0
        chosen = int(np.argmax(np.where(fits, shares @ (room / limits), -1.0)))
        item = members[first[chosen] + taken[chosen]]
        taken[chosen] += 1
        left[chosen] -= 1
        bins[item], places[item] = number, place
        room -= classes[chosen]
        place += 1
    return bins, places


def pack(
    pieces: DataFrame, groups: int, limits: dict[str, int], length_col: str = "length", keys: tuple[str, ...] = ("doc_id", "start")
) -> DataFrame:
    """``pieces`` with the sequence that holds each one and its offset there.

    ``limits`` names the columns to hold back and their largest sum in a sequence; the first one
    must be ``length_col``. Pieces are dealt evenly into ``groups`` by a hash of ``keys`` and each
    group is packed on its own, so the padding that grouping adds is at most one partly filled
    sequence a group. Rows are ordered by all ``keys`` first: a task that runs again packs alike.
    """
    columns = list(limits)
    most = np.array([limits[c] for c in columns])

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(list(keys), kind="stable", ignore_index=True)
        bins, places = fill_bins(group[columns].to_numpy(np.int64), most)
        order = np.lexsort((places, bins))
        lengths = group[length_col].to_numpy()[order]
        before = np.cumsum(lengths) - lengths
        starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offset = before - np.repeat(before[starts], np.diff(np.append(starts, len(order))))
        out = group.iloc[order].assign(sequence_id=group["pack_group"].to_numpy() * 2**32 + bins[order], offset=offset)
        return out.drop(columns="pack_group")

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack_group").applyInPandas(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    max_segments: int = 512,
    max_loss_tokens: int | None = None,
) -> DataFrame:
    """Every text's pieces, packed into sequences of at most ``max_tokens`` ids.

    A sequence also holds at most ``max_segments`` pieces and ``max_loss_tokens`` ids that bear
    loss (all but the first of a piece, which nothing predicts; None: no more than the ids).
    An empty table gives no rows; repeated rows are packed one by one.
    """
    groups = -(-docs.count() // GROUP_ROWS) or 1
    pieces = document_pieces(docs, tokenizer_path, max_tokens).withColumns(
        {"segments": F.lit(1).cast("long"), "loss_tokens": F.col("length") - 1}
    )
    limits = {"length": max_tokens, "segments": max_segments, "loss_tokens": max_loss_tokens or max_tokens}
    packed = pack(pieces, groups, limits, keys=("doc_id", "start", "ids_crc32"))
    return packed.drop("segments", "loss_tokens")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table as packed sequences of 2,048 ids."""
    return pack_documents(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
