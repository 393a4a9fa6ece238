"""Mixing the sources of a corpus to target weights, block by block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recweave.llm.text import read_documents
from recweave.operators.prep import dense_index

BLOCK_WORDS = 128
SHARD_BLOCKS = 8_192
SEED = 42
ROUNDS = 20
# Rows of one window, and tickets of one cell when a ticket's source is looked up.
CHUNK_ROWS = 4_096
CELL_TICKETS = 4_096
WORD = r"[^\x20\x09-\x0D]+"


def sum_before(rows: DataFrame, group: list[str], chunk: Column, order: list[str | Column], value: str, out: str) -> DataFrame:
    """``rows`` with ``out``, the sum of ``value`` over the rows before each in its group.

    Rows are in order of ``chunk``, then ``order``. A window holds one chunk, and another one the
    sums of a group's chunks, so that no task gathers a large group.
    """
    rows = rows.withColumn("__chunk", chunk)
    sums = rows.groupBy(*group, "__chunk").agg(F.sum(value).alias("__sum"))
    earlier = F.sum("__sum").over(Window.partitionBy(*group).orderBy("__chunk")) - F.col("__sum")
    offsets = sums.select(*group, "__chunk", earlier.alias("__offset"))
    inside = Window.partitionBy(*group, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("__inside", F.sum(value).over(inside) - F.col(value))
    return (
        summed.join(offsets, [*group, "__chunk"])
        .withColumn(out, F.col("__inside") + F.col("__offset"))
        .drop("__chunk", "__inside", "__offset")
    )


def shuffled(index: Column, size: Column, *keys: Column) -> Column:
    """A pseudorandom permutation of the numbers below ``size``, one for each value of ``keys``.

    Swap-or-not: each round pairs the numbers that add up to a hashed constant, and a hashed bit
    of the pair tells whether its two numbers change places.
    """

    def swap(at: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit(SEED), step, *keys), size) - at, size)
        return F.when(F.xxhash64(step, F.greatest(at, other), *keys).bitwiseAND(F.lit(1)) == 1, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """``sources`` (``weight``, ``source_size``) with ``target``, their share of all sizes by weight.

    A target stops at ``most`` times the source's size; what is above goes to the other sources by
    weight, until none is above. That is one common level: target = level * weight or the limit.
    """
    limit = most * F.col("source_size")
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (weight or 1), -1.0
    while level > before:
        full = limit <= level * F.col("weight")
        held, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, ((total or 0) - (held or 0)) / free if free else level
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(float(level)) * F.col("weight")))


def place_documents(docs: DataFrame, sources: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents (id, ``source``, ``size``) on the line of their source's words, from ``start``.

    ``sources`` has a number ``part``, the ``source`` and its ``n_docs``. The order is that of
    hashed ids, whatever the partitions. Part and start name a document that has words.
    """
    chunks = F.ceil(F.col("n_docs") / CHUNK_ROWS)
    known = docs.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    mark = F.xxhash64(F.lit(SEED), F.col(id_col))
    return sum_before(known, ["part"], F.pmod(mark, chunks), [mark, F.col(id_col), F.col("size")], "size", "start")


def draw_blocks(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """The blocks of every output shard: ``shard``, ``part`` and ``block``.

    ``sources`` has ``part``, ``n_blocks`` and ``quota``, the number of slots it should fill. Each
    slot of a shard draws a ticket, so the counts of a shard's sources are multinomial. What a
    source draws beyond its quota over all shards goes to the sources that came short, so the whole
    mix meets the quotas. A source's n-th slot takes the n-th block of a pseudorandom permutation,
    a new one after each pass, so its blocks are used equally often, give or take one.
    """
    chunk = F.floor(F.col("part") / CHUNK_ROWS)
    sources = sum_before(sources.where("quota > 0"), [], chunk, ["part"], "quota", "before").checkpoint()
    slots = sources.agg(F.sum("quota")).first()[0] or 0
    ticket = F.pmod(F.xxhash64(F.lit(SEED), F.col("id")), F.lit(max(slots, 1)))
    tickets = spark.range(slots).select(F.floor(F.col("id") / SHARD_BLOCKS).alias("shard"), ticket.alias("ticket"))
    last = F.col("before") + F.col("quota") - 1
    cells = sources.select(
        "part", "before", last.alias("last"), F.explode(F.sequence(F.floor(F.col("before") / CELL_TICKETS), F.floor(last / CELL_TICKETS))).alias("cell")
    )
    drawn = (
        tickets.withColumn("cell", F.floor(F.col("ticket") / CELL_TICKETS))
        .join(cells, "cell")
        .where(F.col("ticket").between(F.col("before"), F.col("last")))
        .groupBy("shard", "part")
        .agg(F.count("*").alias("slots"))
        .checkpoint()
    )
    sums = drawn.groupBy("part").agg(F.sum("slots").alias("got"))
    got = F.coalesce("got", F.lit(0))
    tallied = sources.join(sums, "part", "left").select(
        "part", "n_blocks", "quota", got.alias("got"), F.greatest(got - F.col("quota"), F.lit(0)).alias("over"),
        F.greatest(F.col("quota") - got, F.lit(0)).alias("short"),
    )
    tallied = sum_before(tallied, [], chunk, ["part"], "over", "over_before")
    tallied = sum_before(tallied, [], chunk, ["part"], "short", "short_before").checkpoint()

    turns = sum_before(drawn, ["part"], F.floor(F.col("shard") / CHUNK_ROWS), ["shard"], "slots", "first").join(tallied, "part")
    turns = turns.withColumn("turn", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("slots") - 1)))
    spare = turns.where("turn >= quota").select("shard", (F.col("over_before") + F.col("turn") - F.col("quota")).alias("place"))
    wanted = tallied.where("short > 0").withColumn("turn", F.explode(F.sequence("got", F.col("quota") - 1)))
    moved = wanted.withColumn("place", F.col("short_before") + F.col("turn") - F.col("got")).join(spare, "place")
    kept = turns.where("turn < quota")
    filled = kept.select("shard", "part", "turn", "n_blocks").unionByName(moved.select("shard", "part", "turn", "n_blocks"))
    # A few rows have become all slots here, so they are spread before the permutation.
    filled = filled.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part", "turn")
    turn, size = F.col("turn"), F.col("n_blocks")
    return filled.select("shard", "part", shuffled(turn % size, size, F.col("part"), F.floor(turn / size)).alias("block"))


def mix_documents(placed: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """A mix in which each source fills its ``target``: pieces of documents, by output shard.

    ``placed`` comes from ``place_documents``; ``sources`` also has ``source_size`` and ``target``
    words. The words of a source are cut into blocks of ``block_words``, across documents, and the
    blocks drawn for a shard are joined to what lies in them. Returns ``shard``, ``part``,
    ``block``, the document's ``start``, and the ``first_word`` and number of ``words`` taken.
    A source's words differ from its target by a block and a half at most.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    quotas = sources.where("source_size > 0").select(
        "part", blocks.alias("n_blocks"), F.round(F.col("target") / F.col("source_size") * blocks).cast("long").alias("quota")
    )
    start, end = F.col("start"), F.col("start") + F.col("size")
    low, high = F.greatest(start, F.col("block") * block_words), F.least(end, (F.col("block") + 1) * block_words)
    pieces = (
        placed.where("size > 0")
        .select("part", "start", "size", F.explode(F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))).alias("block"))
        .select("part", "block", "start", (low - start).alias("first_word"), (high - low).alias("words"))
    )
    return draw_blocks(placed.sparkSession, quotas).join(pieces, ["part", "block"])


def source_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes.

    Sources in order of their names, null last, have the ``weights``, repeated as often as needed.
    No word is taken more than ``most`` times. Every row is a document; null texts have no words,
    and nothing is taken of documents without words. Other columns are left out.
    """
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col), F.col(source_col).alias("source"), words.alias("size")).checkpoint()
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    parts = dense_index(sums.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "part").drop("unnamed")
    weight = F.get(F.array(*map(F.lit, weights)), F.col("part") % len(weights))
    sources = source_targets(parts.withColumn("weight", weight).checkpoint(), most).checkpoint()
    placed = place_documents(sized, sources.select("source", "part", "n_docs"), id_col).checkpoint()
    taken = mix_documents(placed, sources).groupBy("part", "start").agg(F.sum("words").alias("taken"))
    return (
        placed.join(taken.withColumn("some", F.lit(True)), [placed["part"] == taken["part"], placed["start"] == taken["start"], placed["size"] > 0], "left")
        .select(placed[id_col], placed["size"], placed["part"], F.coalesce("taken", F.lit(0)).alias("taken"))
        .join(sources.select("part", "source_size", "target"), "part")
        .select(id_col, "size", "source_size", "target", "taken")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, with sources weighing 1, 2 and 3 in turn."""
    return source_mix(read_documents(spark, folder))
