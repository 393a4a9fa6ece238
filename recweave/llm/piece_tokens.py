"""SentencePiece ids of whole texts and back, with one lookup per distinct marked word."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from recweave.llm.text import read_documents

MARK = "▁"
TABLE_CHUNKS = 700_000
CHUNK = re.compile(f"{MARK}+[^{MARK}]*")


class ChunkIds:
    """Ids of marked words: the library segments each distinct one once.

    The library turns every space into a marker and puts one in front. If no piece has a marker
    after another character, no piece crosses into the next marked word, and a text's ids are
    those of its marked words in order. A full table is emptied, which changes no id.
    """

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("this model has pieces that cross white space; its texts can't be cut")
        self.end = np.array([self.library.eos_id()], "<i4").tobytes()
        self.alone = np.array([self.library.piece_to_id(MARK)], "<i4").tobytes()
        self.ids = {"": self.alone}

    @staticmethod
    def chunks(text: str) -> list[str]:
        """The marked words of a text, each without its first marker."""
        if not text:
            return []
        if MARK not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [chunk[1:] for chunk in CHUNK.findall(MARK + text.replace(" ", MARK))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with the end id, as little-endian 32-bit numbers."""
        cut = [self.chunks(text) for text in texts]
        if len(self.ids) >= TABLE_CHUNKS:
            self.ids = {"": self.alone}
        new = list(set().union(*cut).difference(self.ids))
        for start in range(0, len(new), 50_000):
            some = new[start : start + 50_000]
            self.ids.update(zip(some, [struct.pack(f"<{len(i)}i", *i) for i in self.library.encode(some, num_threads=1)], strict=True))
        return [b"".join([*map(self.ids.__getitem__, chunks), self.end]) for chunks in cut]


@lru_cache(maxsize=1)
def chunk_ids(path: str) -> ChunkIds:
    """This worker's table, kept from task to task."""
    return ChunkIds(path)


def _replace(docs: DataFrame, column: str, result: str, kind: str, make: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with ``column`` turned into ``result`` batch by batch; a column of that name is replaced."""
    if result != column:
        docs = docs.drop(result)
    at = docs.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                yield part.remove_column(at).append_column(result, make(part.column(at)))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != column]
    return docs.mapInArrow(run, ", ".join([*fields, f"`{result}` {kind}"]))


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``text_col`` replaced by the library's ids of the whole text, then the end id.

    A null or empty text has the end id alone. Each row is encoded by itself. A column named as
    ``ids_col`` is replaced.
    """

    def ids(texts: pa.Array) -> pa.Array:
        made = chunk_ids(model_path).encode([t or "" for t in texts.to_pylist()])
        offsets = np.cumsum([0, *(len(m) // 4 for m in made)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(made), "<i4")))

    return _replace(docs, text_col, ids_col, "array<int>", ids)


def decode_pieces(docs: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids_col`` replaced by the library's text for those ids; null ids are none."""

    def texts(ids: pa.Array) -> pa.Array:
        library = chunk_ids(model_path).library
        return pa.array([library.decode(i) if i else "" for i in ids.to_pylist()], pa.string())

    return _replace(docs, ids_col, text_col, "string", texts)


def document_piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_documents(spark, folder).select("doc_id", "text"), path)
    digested = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_pieces(digested, path).withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")
