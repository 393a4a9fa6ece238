"""Structured Streaming versions of the recurring jobs.

Each job reads a table folder as a file stream with the declared schema,
runs with ``trigger(availableNow=True)`` (process what has arrived, then
stop), and keeps its progress in a checkpoint, so a restart resumes where
the last committed batch ended. Sinks are exactly-once: folders per batch
that a replayed batch rewrites with identical content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.operators import graph as G
from recweave.sources.schemas import schema_of
from recweave.sources.tables import is_folder, path_exists


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table: ``<folder>/<name>.parquet``, a file or a folder of files, or a folder ``<folder>/<name>``."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder = folder.rstrip("/")
    if path_exists(spark, f"{folder}/{name}"):
        return reader.parquet(f"{folder}/{name}")
    if is_folder(spark, f"{folder}/{name}.parquet"):
        return reader.parquet(f"{folder}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _of_same_days(stored: DataFrame, events: DataFrame) -> DataFrame:
    """The ``stored`` rows of the days that ``events`` hold, named one by one so that only their folders are read."""
    return stored.where(F.col("day").isin([r.day for r in events.select("day").distinct().collect()]))


def _write_by_day(rows: DataFrame, path: str) -> None:
    """Write ``rows`` with a folder per day.

    Rows are dealt by day first, so a day lies in few tasks. Tasks that each
    held rows of every day would write a file for every day apiece.
    """
    rows.repartitionByRange("day", "interaction_id").write.mode("overwrite").partitionBy("day").parquet(path)


def ingest_interactions(stream: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Append each event once per interaction id to ``table``; events without a time go to ``quarantine``.

    Copies of an id are identical, so they share a day: a batch keeps the
    events whose id is not stored for their day yet, however late they come.
    Both outputs have a folder per batch, which a replayed batch writes again.
    """
    spark = stream.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        batch.where(F.col("event_time").isNull()).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        events = batch.where(F.col("event_time").isNotNull()).dropDuplicates(["interaction_id"])
        events = events.withColumn("event_ts", F.timestamp_seconds("event_time")).withColumn("day", F.floor(F.col("event_time") / 86400).cast("int"))
        if batch_id:
            stored = spark.read.schema("interaction_id string, batch long, day int").parquet(table).where(F.col("batch") < batch_id)
            stored = _of_same_days(stored, events).select("day", "interaction_id")
            same = events["day"].eqNullSafe(stored["day"]) & events["interaction_id"].eqNullSafe(stored["interaction_id"])
            events = events.join(stored, same, "left_anti").checkpoint(eager=True)
        _write_by_day(events, f"{table}/batch={batch_id}")

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold).trigger(availableNow=True).start())


def sliding_trend_counts(stream: DataFrame, out: str, checkpoint: str, days: int = 7) -> None:
    """Per-item counts over windows of ``days`` days that start at every UTC midnight.

    Copies of an event are identical, so they share a day: a batch keeps the
    events whose id is not stored for that day yet, however late they come,
    and adds its counts per day and item. ``counts/batch=b`` holds the windows
    after batch ``b``, each the sum of its days. A replayed batch reads only
    the batches before it and writes the same folders again.
    """
    spark = stream.sparkSession

    def before(name: str, schema: str, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(f"{schema}, batch long").parquet(f"{out}/{name}").where(F.col("batch") < batch_id).drop("batch")

    def fold(batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col("event_time").isNotNull()).select(
            "interaction_id", "item_id", F.floor(F.col("event_time") / 86400).cast("int").alias("day")
        )
        stored = _of_same_days(before("ids", "interaction_id string, day int", batch_id), events)
        same = events["day"].eqNullSafe(stored["day"]) & events["interaction_id"].eqNullSafe(stored["interaction_id"])
        fresh = events.dropDuplicates(["interaction_id", "day"]).join(stored, same, "left_anti").checkpoint(eager=True)
        added = fresh.groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("events"))
        added.write.mode("overwrite").parquet(f"{out}/daily/batch={batch_id}")
        daily = spark.read.schema("day int, item_id string, events long, batch long").parquet(f"{out}/daily")
        per_day = daily.where(F.col("batch") <= batch_id).groupBy("day", "item_id").agg(F.sum("events").alias("events"))
        start = F.timestamp_seconds(F.col("first").cast("long") * 86400)
        windows = per_day.withColumn("first", F.explode(F.sequence(F.col("day") - (days - 1), F.col("day"))))
        windows.groupBy("first", "item_id").agg(F.sum("events").alias("interaction_count")).select(
            start.alias("window_start"),
            F.timestamp_seconds((F.col("first").cast("long") + days) * 86400).alias("window_end"),
            "item_id",
            "interaction_count",
        ).write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
        # Written last, by day: later batches look up only the days that they hold.
        _write_by_day(fresh.select("interaction_id", "day"), f"{out}/ids/batch={batch_id}")

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold).trigger(availableNow=True).start())


def latest_snapshot(spark: SparkSession, out: str, marker: str = "_SUCCESS") -> str | None:
    """The folder of the highest committed batch below ``out``: folders ``batch=N`` holding ``marker``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    best = None
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), marker)):
            n = int(name.split("=", 1)[1])
            best = n if best is None or n > best else best
    return None if best is None else f"{out}/batch={best}"


def refresh_cooccurrence(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Fold arriving session rows into the co-occurrence graph with additive counts.

    State is a snapshot per batch: the (session, item) memberships seen so
    far, pair counts and per-item session counts. Batch ``b`` reads the
    snapshot of the batch before it, adds the memberships it has not seen,
    the pairs they form (new with new, new with old of the same session)
    and their item counts, and writes ``batch=b``. Replaying ``b`` reads the
    same predecessor and rewrites the same snapshot.
    """
    spark = stream.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        prev = f"{out}/batch={batch_id - 1}" if batch_id > 0 else None
        schema_m = "g string, item string"
        if prev:
            members = spark.read.parquet(f"{prev}/members")
            pairs = spark.read.parquet(f"{prev}/pairs")
            items = spark.read.parquet(f"{prev}/items")
        else:
            members = spark.createDataFrame([], schema_m)
            pairs = spark.createDataFrame([], "src string, dst string, shared long")
            items = spark.createDataFrame([], "item string, sessions long")
        fresh = G.memberships(batch, "session_id", "item_id").join(members, ["g", "item"], "left_anti").checkpoint(eager=True)
        old_touched = members.join(fresh.select("g").distinct(), "g", "left_semi")
        a = fresh.select("g", F.col("item").alias("a"))
        b = fresh.select("g", F.col("item").alias("b"), F.lit(True).alias("_new")).unionByName(
            old_touched.select("g", F.col("item").alias("b"), F.lit(False).alias("_new"))
        )
        new_pairs = (
            a.join(b, "g")
            .where((F.col("a") != F.col("b")) & (~F.col("_new") | (F.col("a") < F.col("b"))))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("shared"))
        )
        new_items = fresh.groupBy("item").agg(F.count(F.lit(1)).alias("sessions"))
        snap = f"{out}/batch={batch_id}"
        pairs.unionByName(new_pairs).groupBy("src", "dst").agg(F.sum("shared").alias("shared")).write.mode("overwrite").parquet(
            f"{snap}/pairs"
        )
        items.unionByName(new_items).groupBy("item").agg(F.sum("sessions").alias("sessions")).write.mode("overwrite").parquet(
            f"{snap}/items"
        )
        # Written last: its _SUCCESS marker commits the snapshot.
        members.unionByName(fresh).write.mode("overwrite").parquet(f"{snap}/members")

    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold).trigger(availableNow=True).start()
    _run(q)


def graph_from_snapshot(spark: SparkSession, snap: str) -> DataFrame:
    """Jaccard pairs of a co-occurrence snapshot."""
    pairs = spark.read.parquet(f"{snap}/pairs")
    items = spark.read.parquet(f"{snap}/items")
    s = items.select(F.col("item").alias("src"), F.col("sessions").alias("src_sessions"))
    d = items.select(F.col("item").alias("dst"), F.col("sessions").alias("dst_sessions"))
    return pairs.join(s, "src").join(d, "dst").select(
        "src", "dst", "shared", "src_sessions", "dst_sessions",
        (F.col("shared") / (F.col("src_sessions") + F.col("dst_sessions") - F.col("shared"))).alias("jaccard"),
    )
