"""Editor-session sequences and web sessionization.

Sessions are short in practice, but nothing here assumes it: per-session
orderings are window sorts (linear memory per task after the shuffle), top-n
cuts are ``row_number <= n`` filters that Spark turns into a partial
per-partition limit before the exchange, and only the operators whose output
*is* a per-session list collect one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recweave.operators.clean import clean_session_items
from recweave.operators.walks import group_index


def session_order() -> list:
    """Rows of a session in upload order: event_order, then ts, then item_id."""
    return [F.col("event_order").asc(), F.col("ts").asc(), F.col("item_id").asc()]


def positioned_items(si: DataFrame) -> DataFrame:
    """Clean session rows with ``position`` (1-based) and ``length`` of their session."""
    clean = clean_session_items(si.select("session_id", "item_id", "event_order", "ts"))
    w = Window.partitionBy("session_id").orderBy(*session_order())
    return clean.withColumn("position", F.row_number().over(w)).withColumn(
        "length", F.count(F.lit(1)).over(Window.partitionBy("session_id"))
    )


def filter_short_sessions(si: DataFrame, min_items: int = 3) -> DataFrame:
    """Clean rows of sessions with at least ``min_items`` rows (repeated items count)."""
    clean = clean_session_items(si.select("session_id", "item_id", "event_order", "ts"))
    sizes = clean.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_items)
    return clean.join(sizes.select("session_id"), "session_id", "left_semi")


def session_sequences(si: DataFrame) -> DataFrame:
    """One row per session: its items in upload order, repeats kept."""
    clean = clean_session_items(si.select("session_id", "item_id", "event_order", "ts"))
    packed = F.struct(F.col("event_order"), F.col("ts"), F.col("item_id"))
    return clean.groupBy("session_id").agg(
        F.transform(F.array_sort(F.collect_list(packed)), lambda s: s["item_id"]).alias("items")
    )


def history_target_pairs(seqs: DataFrame) -> DataFrame:
    """Sessions of two or more items: all but the last as history, the last as target."""
    n = F.size("items")
    return seqs.where(n >= 2).select(
        F.col("session_id").alias("user"),
        F.slice("items", 1, n - 1).alias("history"),
        F.element_at("items", -1).alias("target"),
        F.lit(1).alias("label"),
    )


def last_rows(si: DataFrame, n: int = 5) -> DataFrame:
    """The last ``min(n, length)`` rows of every session; recency 1 is the last row."""
    clean = clean_session_items(si.select("session_id", "item_id", "event_order", "ts"))
    w = Window.partitionBy("session_id").orderBy(
        F.col("event_order").desc(), F.col("ts").desc(), F.col("item_id").desc()
    )
    return clean.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)


def query_truth_pairs(si: DataFrame) -> DataFrame:
    """Query = second-to-last item, truth = last item, for sessions of two or more rows."""
    last2 = last_rows(si, 2)
    return last2.groupBy("session_id").agg(
        F.max(F.when(F.col("recency") == 2, F.col("item_id"))).alias("query"),
        F.max(F.when(F.col("recency") == 1, F.col("item_id"))).alias("truth"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") == 2).drop("_n")


def first_rows(si: DataFrame, n: int) -> DataFrame:
    """The first ``min(n, length)`` rows of every session with their position."""
    clean = clean_session_items(si.select("session_id", "item_id", "event_order", "ts"))
    w = Window.partitionBy("session_id").orderBy(*session_order())
    return clean.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def context_windows(si: DataFrame, size: int = 13, block: int = 4096) -> DataFrame:
    """For each position p >= 2: up to ``size`` preceding items, the time of the last of them, and the item at p.

    A session is cut into blocks of ``block`` positions, and each block also
    receives the ``size`` rows before it, so a very long session is spread
    over many tasks.
    """
    clean = clean_session_items(si.select("session_id", "item_id", "event_order", "ts"))
    at = F.col("_at")
    home = F.floor(at / block)
    homes = F.array_distinct(F.array(home, F.floor((at + size) / block)))
    rows = group_index(clean, "session_id", session_order(), "_at").select(
        "session_id", "item_id", "ts", "_at", home.alias("_home"), F.explode(homes).alias("_block")
    )
    w = Window.partitionBy("session_id", "_block").orderBy("_at")
    out = rows.select(
        "session_id",
        (at + 1).cast("int").alias("position"),
        F.collect_list("item_id").over(w.rowsBetween(-size, -1)).alias("context"),
        F.lag("ts").over(w).alias("context_time"),
        F.col("item_id").alias("target"),
        (F.col("_home") == F.col("_block")).alias("_own"),
    )
    return out.where(F.col("_own") & (F.col("position") >= 2)).drop("_own")


def build_web_sessions(inter: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Web sessions from the interaction log.

    Events with a session id group by it. Events without one are cut per user
    at gaps above ``gap_seconds``. Events in one slot of that length always
    share a session, so they are first reduced to a row per user and slot, and
    only those rows are put in order: a user has few slots, however many events.
    """
    ev = inter.select("interaction_id", "user_id", "item_id", "session_id", "event_time").where(
        F.col("event_time").isNotNull()
    ).dropDuplicates(["interaction_id"])
    given = (
        ev.where(F.col("session_id").isNotNull())
        .groupBy(F.col("session_id").alias("session_key"))
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("event_time").alias("_first"),
            F.max("event_time").alias("_last"),
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("item_id").alias("distinct_assets"),
        )
    )
    loose = ev.where(F.col("session_id").isNull() & F.col("user_id").isNotNull()).withColumn(
        "_slot", F.floor(F.col("event_time") / gap_seconds)
    )
    slots = loose.groupBy("user_id", "_slot").agg(
        F.min("event_time").alias("_from"), F.max("event_time").alias("_to"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("user_id").orderBy("_slot")
    opens = F.coalesce(F.col("_from") - F.lag("_to").over(w) > gap_seconds, F.lit(True))
    numbered = slots.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(w))
    assets = (
        loose.select("user_id", "_slot", "item_id").distinct()
        .join(numbered.select("user_id", "_slot", "_session"), ["user_id", "_slot"])
        .groupBy("user_id", "_session")
        .agg(F.countDistinct("item_id").alias("distinct_assets"))
    )
    cut = (
        numbered.groupBy("user_id", "_session")
        .agg(F.min("_from").alias("_first"), F.max("_to").alias("_last"), F.sum("_n").alias("events"))
        .join(assets, ["user_id", "_session"])
        .select(
            F.concat_ws(":", F.col("user_id"), F.col("_first").cast("string")).alias("session_key"),
            "user_id", "_first", "_last", "events", "distinct_assets",
        )
    )
    return given.unionByName(cut).select(
        "session_key",
        "user_id",
        F.timestamp_seconds("_first").alias("start"),
        (F.col("_last") - F.col("_first")).alias("duration_s"),
        "events",
        "distinct_assets",
    )
