"""Removal of passages that stand in more than one place of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.induced_sort import repeated_strings, smallest_positions
from recweave.llm.text import read_documents

# Different passages that a task holds at once, and most texts with a name that are sorted together.
HELD_ROWS = 60_000
HOT_ROWS = 60_000
# Bytes of a character that a cut has split, at the start or end of what stays of valid UTF-8.
SPLIT = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
PASSAGE = {
    "shard": pa.int64(), "passage": pa.binary(), "before": pa.int32(), "strings": pa.int32(),
    "owner1": pa.list_(pa.int64()), "owner2": pa.list_(pa.int32()), "start": pa.list_(pa.int64()),
}


def _sampled(texts: DataFrame, width: int) -> DataFrame:
    """Name of each sampled position, its place packed into one number, and if the text has the name anew."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [smallest_positions(t.encode(), width) for t in batch.column("body").to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            name, at, first, count = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True))
            place = first << 16 | (at - first) << 8 | (count - 1)
            fresh = np.zeros(len(name), np.int32)
            fresh[np.unique(np.stack([owner.to_numpy(), name]), axis=1, return_index=True)[1]] = 1
            keys = [batch.column(k).take(owner) for k in ("key1", "key2")]
            columns = [*keys, pa.array(name), pa.array(place), pa.array(fresh)]
            yield pa.RecordBatch.from_arrays(columns, ["key1", "key2", "name", "place", "fresh"])

    return texts.mapInArrow(sample, "key1 long, key2 int, name long, place long, fresh int")


def _passages(texts: DataFrame, width: int) -> DataFrame:
    """Each different passage at the ``places`` of ``texts``, once per task, with its owner.

    A passage that a task meets twice is known to be repeated. Its owners go on in a row without a
    passage, to a shard of their own, and the passage itself goes on without owners: however many
    texts hold it, its shard gets one row from a task.

    Passages of one name go to one shard. A name that over ``HOT_ROWS`` texts have is cut into its
    single strings instead, each named by its own content: equal strings still meet, and the
    name's rows spread over all shards.
    """

    def emit(held: dict) -> pa.RecordBatch:
        rows = []
        for passage, owners in held.items():
            lists = [list(x) for x in zip(*owners, strict=True)]
            if len(owners) == 1:
                rows.append((*passage, *lists))
            else:
                rows += [(*passage, [], [], []), (owners[0][0], None, 0, passage[3], *lists)]
        columns = list(zip(*rows, strict=True)) or [[]] * len(PASSAGE)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, PASSAGE.values(), strict=True)], list(PASSAGE))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("key1", "key2", "body", "names", "places", "hots"))
            for key1, key2, body, names, places, hots in zip(*columns, strict=True):
                text = body.encode()
                for name, place, often in zip(names, places, hots, strict=True):
                    start, before, strings = place >> 16, place >> 8 & 255, (place & 255) + 1
                    if not often:
                        passage = name, text[start : start + strings + width - 1], before, strings
                        held.setdefault(passage, []).append((key1, key2, start))
                        continue
                    for i in range(strings):
                        string = text[start + i : start + i + width]
                        passage = xxhash.xxh64_intdigest(string) - 2**63, string, before - i, 1
                        held.setdefault(passage, []).append((key1, key2, start + i))
                if len(held) >= HELD_ROWS:
                    yield emit(held)
                    held = {}
        yield emit(held)

    kinds = "shard long, passage binary, before int, strings int, owner1 array<long>, owner2 array<int>, start array<long>"
    return texts.mapInArrow(cut, kinds)


def _united(key1: np.ndarray, key2: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Ranges that follow or overlap their forerunner in the same text, put together.

    A range that only touches one further back may stay apart, which changes no union.
    """
    order = np.lexsort((end, begin, key2, key1))
    key1, key2, begin, end = (c[order] for c in (key1, key2, begin, end))
    apart = np.ones(len(order), bool)
    apart[1:] = (key1[1:] != key1[:-1]) | (key2[1:] != key2[:-1]) | (begin[1:] > end[:-1])
    first = np.flatnonzero(apart)
    longest = np.maximum.reduceat(end, first) if len(first) else end
    return [key1[first], key2[first], begin[first], longest]


def _repeated_spans(passages: DataFrame, width: int) -> DataFrame:
    """Byte ranges of each owner that are covered by repeated strings."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        before, strings = (table.column(c).to_numpy() for c in ("before", "strings"))
        open_rows = table.column("passage").is_valid().to_numpy()
        passages = table.column("passage").drop_null().to_pylist()
        found = repeated_strings(passages, before[open_rows], strings[open_rows], width)
        flags = np.arange(found.shape[1]) < strings[:, None]
        flags[open_rows] = found
        owners = [table.column(c).combine_chunks() for c in ("owner1", "owner2", "start")]
        held = np.diff(owners[0].offsets.to_numpy())
        edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        times = held[row]
        offset = owners[0].offsets.to_numpy() - owners[0].offsets[0].as_py()
        at = np.repeat(offset[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
        key1, key2, start = (o.flatten().to_numpy()[at] for o in owners)
        begin, end = start + np.repeat(first, times), start + np.repeat(last, times) + width - 1
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _united(key1, key2, begin, end)], ["key1", "key2", "begin", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= HELD_ROWS:
                table = pa.Table.from_batches(held)
                shard = table.column("shard").to_numpy()
                whole = int(np.searchsorted(shard, shard[-1]))
                if whole:
                    yield spans(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield spans(pa.Table.from_batches(held))

    ordered = passages.repartition("shard").sortWithinPartitions("shard")
    return ordered.mapInArrow(sort, "key1 long, key2 int, begin long, end long")


def _kept_runs(data: Column, begins: Column, ends: Column) -> Column:
    """What stays of ``data`` between ranges sorted by both begin and end, run by run."""
    starts, stops = F.concat(F.array(F.lit(0).cast("long")), ends), F.concat(begins, F.array(F.octet_length(data).cast("long")))
    gaps = F.filter(F.arrays_zip(starts.alias("at"), stops.alias("to")), lambda x: x["to"] > x["at"])
    return F.transform(gaps, lambda x: F.substr(data, (x["at"] + 1).cast("int"), (x["to"] - x["at"]).cast("int")))


def _whole_characters(run: Column) -> Column:
    """A run of bytes as text, without the characters split at its ends."""
    trimmed = F.regexp_replace(F.decode(run, "ISO-8859-1"), SPLIT, "")
    return F.encode(trimmed, "ISO-8859-1").cast("string")


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without any byte that a repeated string of ``min_bytes`` bytes covers.

    A string is repeated if it also starts anywhere else, in the same text or another; all its
    places lose it, and strings are judged on the input. Matches end at a text's ends. Texts are
    sampled at positions that depend on nearby bytes alone, those whose names occur twice are
    gathered by name with the passage around them, and the order of all suffixes there is induced
    from that of the sampled ones.

    Adds ``kept`` (the remaining bytes), ``n_bytes`` (before), ``n_removed`` and ``n_spans``
    (removed runs); columns of these names are replaced. ``text_col`` holds the kept bytes as text,
    without the characters that a cut has split. A null text is empty. Repeated rows repeat each
    other, so all of them lose what is long enough.
    """
    if not 128 <= min_bytes <= 256:
        raise ValueError("strings of 128 to 256 bytes can be compared")
    names = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    body = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.struct(*[c for c in names if c != text_col]).alias("row"),
        body.alias("body"),
        F.xxhash64(id_col, body).alias("key1"),
        F.hash(id_col, body).alias("key2"),
    )
    sampled = _sampled(texts.select("key1", "key2", "body"), min_bytes)
    # As a table of its own, so that adaptive execution can split the join at a frequent name.
    often = (
        sampled.groupBy("name")
        .agg(F.count("*").alias("places"), F.sum("fresh").alias("texts"))
        .where("places > 1")
        .select("name", (F.col("texts") > HOT_ROWS).alias("hot"))
        .checkpoint()
    )
    places = (
        sampled.join(often, "name")
        .groupBy("key1", "key2")
        .agg(*[F.collect_list(c).alias(c + "s") for c in ("name", "place", "hot")])
    )
    spans = (
        _repeated_spans(_passages(texts.join(places, ["key1", "key2"]), min_bytes), min_bytes)
        .groupBy("key1", "key2")
        .agg(*[F.sort_array(F.collect_list(c)).alias(c + "s") for c in ("begin", "end")])
    )
    data = F.col("body").cast("binary")
    runs = _kept_runs(data, F.col("begins"), F.col("ends"))
    kept = F.aggregate(runs, F.lit(b""), lambda done, run: F.concat(done, run))
    gaps = F.filter(F.arrays_zip(F.slice("begins", F.lit(2), F.size("begins")).alias("to"), F.col("ends").alias("at")), lambda x: x["to"] > x["at"])
    cut = (
        texts.join(spans, ["key1", "key2"], "left")
        .withColumn("kept", F.when(F.col("begins").isNull(), data).otherwise(kept))
        .withColumn("n_bytes", F.octet_length("body").cast("long"))
        .withColumn("n_removed", F.col("n_bytes") - F.octet_length("kept"))
        .withColumn("n_spans", F.when(F.col("begins").isNull(), 0).otherwise(F.size(gaps) + 1).cast("long"))
    )
    whole = F.array_join(F.transform(runs, _whole_characters), "")
    text = F.when(F.col("begins").isNull(), F.col("body")).otherwise(whole)
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names]
    return cut.select(*columns, "kept", "n_bytes", "n_removed", "n_spans")


def document_passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes, removed runs and the digest of what stays of every document."""
    cut = remove_repeated_passages(read_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
