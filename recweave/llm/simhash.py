"""Near-duplicate texts by fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.components import connected_components
from recweave.llm.text import read_documents

SEED = 42
BLOCK = 65_536


def fingerprint(text: str | None, words: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles.

    Shingles of ``words`` words count as often as they occur; a shorter text is one shingle, and a
    text without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    hashes = [xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*(found[i:] for i in range(size))))]
    total = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = np.array(hashes[start : start + BLOCK], "<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``fingerprint`` (the 64 bits as a signed number) of every row."""
    source = docs.select(F.col(id_col), F.col(text_col))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], [id_col, "fingerprint"])

    return source.mapInArrow(measure, f"`{id_col}` {source.schema[0].dataType.simpleString()}, fingerprint long")


def _bit(i: Column) -> Column:
    """The bit at place ``i`` from 1, or none at 0."""
    return F.when(i == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), (i - 1).cast("int")))


def _syndrome(word: Column) -> Column:
    """Exclusive or of the places of the set bits of a 31-bit word: 0 for a codeword."""
    total = F.lit(0)
    for k in range(5):
        places = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        total = total + (F.bit_count(word.bitwiseAND(F.lit(places))) % 2) * (1 << k)
    return total


def anchored(prints: DataFrame) -> DataFrame:
    """``print`` with its ``home`` anchor and all ``near`` anchors, for each 31-bit half.

    Anchors are the words of the perfect Hamming code of 31 bits, which has a word within one bit
    of anything. ``home`` is that word; ``near`` holds all words within two bits (16 at most).
    """
    half = F.explode(F.array(*[F.struct(F.lit(n).alias("half"), F.shiftrightunsigned("print", 32 * n).bitwiseAND(F.lit(2**31 - 1)).alias("word")) for n in (0, 1)]))
    marked = prints.select("print", half.alias("x")).select("print", "x.*").withColumn("s", _syndrome(F.col("word")))
    word, s = F.col("word"), F.col("s")
    pairs = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: i < i.bitwiseXOR(s))
    near = F.transform(pairs, lambda i: word.bitwiseXOR(_bit(i)).bitwiseXOR(_bit(i.bitwiseXOR(s))))
    return marked.select(
        "print", "half", word.bitwiseXOR(_bit(s)).alias("home"), F.when(s == 0, F.array(word)).otherwise(near).alias("near")
    )


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of different fingerprints that differ in ``max_bits`` bits or fewer.

    Of two fingerprints with up to three different bits, one half differs in at most one. There,
    the anchor within one bit of the first is within two bits of the second, so comparing homes
    with near anchors finds every pair. A fingerprint has at most 2,080 others within two bits,
    whatever the size of the corpus, so pairs grow with the fingerprints and not with their square.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors cover differences of up to three bits")
    marked = anchored(prints)
    homes = marked.select(F.col("print").alias("a"), "half", F.col("home").alias("anchor"))
    copies = marked.select(F.col("print").alias("b"), "half", F.explode("near").alias("anchor"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return homes.join(copies.hint("merge"), ["half", "anchor"]).where(close).select("a", "b")


def near_duplicates(
    docs: DataFrame, words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's id, ``fingerprint`` and ``component_id``: the smallest id reachable over links.

    Rows link when their fingerprints differ in at most ``max_bits`` bits. Equal fingerprints are
    one node, so thousands of copies cost one comparison. Texts without words share fingerprint 0.
    Null ids are never the smallest; repeated rows get equal results; other columns are left out.
    """
    marked = fingerprints(docs, words, id_col, text_col).checkpoint()
    # Each fingerprint becomes some thirty rows, so their small table is spread before that. The hashed
    # key differs from that of the distinct rows, else Spark would leave the step out.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = marked.select(F.col("fingerprint").alias("print")).distinct().repartition(spread, F.xxhash64("print"))
    # Tables that grow with the documents are joined by shuffle: a broadcast would fill the driver's memory.
    groups = connected_components(close_pairs(prints, max_bits)).hint("merge")
    nodes = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    nodes = nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    found = nodes.join(least.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(found.hint("merge"), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: shingles of three words, two bits."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
