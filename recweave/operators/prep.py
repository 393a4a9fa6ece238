"""Dataset preparation for model training: canonical columns, label scaling,
multi-value features, chronological splits, vocabularies, negatives, batches."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recweave.functions.core import uniform
from recweave.operators.clean import maybe_broadcast
from recweave.operators.walks import group_index


def canonicalize_columns(df: DataFrame, mapping: dict[str, str], required=("user", "time")) -> DataFrame:
    """Rename columns by ``mapping`` (lower-casing the rest) and fail if a required one is missing."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    renamed = lowered.withColumnsRenamed({k.lower(): v for k, v in mapping.items() if k.lower() in lowered.columns})
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        raise ValueError(f"required columns missing after renaming: {missing}")
    return renamed


def normalize_labels(df: DataFrame, col: str = "rating", out: str = "label") -> DataFrame:
    """``col / max(col)`` over the whole table (a division by the maximum, not min-max)."""
    top = df.agg(F.max(col).alias("_max"))
    return df.crossJoin(F.broadcast(top)).withColumn(out, F.try_divide(F.col(col), F.col("_max"))).drop("_max")


def split_multi_value(
    df: DataFrame, col: str, sep: str = "|", max_len: int = 3, pad: str = "missing", prefix: str | None = None
) -> DataFrame:
    """Split ``col`` on ``sep`` into ``prefix_1..prefix_max_len``.

    Longer lists are truncated; absent or empty parts and null values become ``pad``.
    """
    prefix = prefix or col
    parts = F.split(F.col(col), re.escape(sep), -1)
    out = df
    for i in range(1, max_len + 1):
        part = F.try_element_at(parts, F.lit(i))
        out = out.withColumn(f"{prefix}_{i}", F.coalesce(F.nullif(part, F.lit("")), F.lit(pad)))
    return out


def chrono_split(
    df: DataFrame, user: str, order: list, test_size: float = 0.2, out: str = "split"
) -> DataFrame:
    """Per user in ``order``, the first max(1, floor(n * (1 - test_size))) rows are 'train'.

    Rows are numbered across range partitions, so a user with very many rows
    spans several tasks. The cut is computed in decimal so that, for example,
    10 rows at a test share of 0.8 keep exactly 2 training rows.
    """
    keep = Decimal(1) - Decimal(str(test_size))
    sizes = df.groupBy(F.col(user).alias("_user")).agg(F.count(F.lit(1)).alias("_rows"))
    cut = F.greatest(F.lit(1).cast("long"), F.floor(F.col("_rows").cast("decimal(20,0)") * F.lit(keep)).cast("long"))
    numbered = group_index(df, user, order, "_at")
    return (
        numbered.join(sizes, F.col(user).eqNullSafe(F.col("_user")))
        .withColumn(out, F.when(F.col("_at") < cut, F.lit("train")).otherwise(F.lit("test")))
        .drop("_user", "_rows", "_at")
    )


def dense_index(df: DataFrame, order_cols: list[str], idx_col: str = "idx") -> DataFrame:
    """0-based position of every row in the total order of ``order_cols``.

    The rows are range-partitioned and sorted by Spark, checkpointed so that the
    partition layout is fixed, and numbered as partition offset + position in
    partition. No step gathers the rows into one task.
    """
    ordered = df.orderBy(*order_cols).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(idx_col, (F.col("_off") + local).cast("int"))
        .drop("_pid", "_mid", "_off")
    )


def build_vocabulary(train: DataFrame, features: dict[str, str], numeric: set[str] = frozenset()) -> DataFrame:
    """Zero-based vocabularies ``(feature, value, idx)`` in ascending value order.

    ``features`` maps a feature name to a column of ``train`` (or an array
    column, whose elements all count). Numeric features sort by number; the
    value is written as text.
    """
    vocabs = []
    for name, col in features.items():
        c = F.col(col)
        is_array = dict(train.dtypes)[col].startswith("array")
        values = train.select((F.explode(c) if is_array else c).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        indexed = dense_index(values, ["_v"], "idx")
        vocabs.append(indexed.select(F.lit(name).alias("feature"), F.col("_v").cast("string").alias("value"), "idx"))
    out = vocabs[0]
    for v in vocabs[1:]:
        out = out.unionByName(v)
    return out


def encode_with_vocabulary(df: DataFrame, vocab: DataFrame, feature: str, col: str, out: str, cast: str | None = None) -> DataFrame:
    """Left-join ``col`` to the feature's vocabulary; unseen values get the vocabulary size."""
    v = vocab.where(F.col("feature") == feature)
    size = v.agg(F.count(F.lit(1)).cast("int").alias(f"_size_{out}"))
    lookup = v.select(F.col("value").alias(f"_val_{out}"), F.col("idx").alias(f"_idx_{out}"))
    key = F.col(col).cast("string")
    joined = df.join(maybe_broadcast(lookup), key == F.col(f"_val_{out}"), "left").crossJoin(F.broadcast(size))
    return joined.withColumn(out, F.coalesce(F.col(f"_idx_{out}"), F.col(f"_size_{out}"))).drop(
        f"_val_{out}", f"_idx_{out}", f"_size_{out}"
    )


def dataset_stats(df: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Users, items, rows and density 100 * rows / (users * items)."""
    s = df.agg(
        F.countDistinct(user).alias("users"), F.countDistinct(item).alias("items"), F.count(F.lit(1)).alias("rows")
    )
    return s.withColumn(
        "density", F.try_divide(F.lit(100.0) * F.col("rows"), F.col("users").cast("double") * F.col("items"))
    )


def sample_negatives(
    positives: DataFrame,
    rated: DataFrame,
    catalogue: DataFrame,
    user: str,
    item: str,
    num_neg: int = 3,
    seed: int = 42,
    first_round: int = 64,
) -> DataFrame:
    """Repeatable negatives: for negative j, the first attempt a whose draw the user never rated.

    A draw is ``catalogue[floor(u(seed, user, item, j, a) * N)]``. Each pair meets
    the positions that its user rated once, and draws until one is not among
    them, so draws are never shuffled. Slots still open after ``first_round``
    attempts go on in further, longer rounds. Users who rated the whole catalogue
    get none, and every other slot is drawn until it has a film.
    """
    cat = dense_index(catalogue.select(F.col(item).alias("_cand")).distinct(), ["_cand"], "_pos")
    n_items = cat.count()
    cat_b = maybe_broadcast(cat)
    positions = rated.select(user, F.col(item).alias("_cand")).distinct().join(cat_b, "_cand")
    per_user = positions.groupBy(user).agg(F.collect_list("_pos").alias("_rated"))
    slots = positives.select(user, item).distinct().withColumn("_js", F.sequence(F.lit(1), F.lit(num_neg)))
    found = []
    start, width = 0, first_round
    while True:
        met = slots.join(per_user, user, "left").withColumn("_rated", F.coalesce("_rated", F.array().cast("array<int>")))
        open_slots = met.where(F.size("_rated") < n_items).select(user, item, "_rated", F.explode("_js").alias("neg_index"))

        def unrated(neg: Column, a: Column) -> Column:
            pos = F.floor(uniform(seed, F.col(user), F.col(item), F.col("neg_index"), a) * n_items).cast("int")
            return F.when(neg.isNotNull(), neg).otherwise(F.try_element_at(F.filter(F.array(pos), lambda p: ~F.array_contains("_rated", p)), F.lit(1)))

        attempts = F.sequence(F.lit(start), F.lit(start + width - 1))
        drawn = open_slots.select(user, item, "neg_index", F.aggregate(attempts, F.lit(None).cast("int"), unrated).alias("_pos"))
        drawn = drawn.checkpoint(eager=True)
        found.append(drawn.where(F.col("_pos").isNotNull()))
        slots = drawn.where(F.col("_pos").isNull()).select(user, item, F.array("neg_index").alias("_js"))
        if slots.isEmpty():
            break
        start, width = start + width, width * 4
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.join(cat_b, "_pos").select(user, item, F.col("neg_index").cast("int"), F.col("_cand").alias("neg_" + item))


def shuffle_batches(pairs: DataFrame, keys: list[str], batch_size: int = 16384, epochs=(1, 2), seed: int = 42) -> DataFrame:
    """Repeatable mini-batch id per pair and epoch: floor(u(seed, epoch, keys) * B)."""
    p = pairs.count()
    n_batches = max(1, -(-p // batch_size))
    ep = pairs.sparkSession.createDataFrame([(int(e),) for e in epochs], "epoch int")
    out = pairs.crossJoin(F.broadcast(ep))
    return out.withColumn(
        "batch_id", F.floor(uniform(seed, F.col("epoch"), *[F.col(k) for k in keys]) * n_batches).cast("int")
    )


def top_unseen_by_rank(
    users: DataFrame,
    ranked: DataFrame,
    seen: DataFrame,
    user: str,
    item: str,
    k: int,
    rank_col: str = "_g",
) -> DataFrame:
    """The ``k`` best items per user that the user has not seen.

    ``ranked`` holds every item with its 0-based global rank. A user who saw
    ``n`` items needs only ranks below k + n, so each user is joined to exactly
    that many rank slots (linear in the users' histories) and the seen items
    are removed by an anti-join. No user is paired with the whole catalogue.
    """
    n_seen = seen.select(user, item).distinct().groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
    u = users.select(user).distinct().join(n_seen, user, "left").fillna(0, ["_n"])
    slots = u.select(user, F.explode(F.sequence(F.lit(0), F.col("_n") + k - 1)).alias(rank_col))
    cand = slots.join(maybe_broadcast(ranked), rank_col).join(seen.select(user, item).distinct(), [user, item], "left_anti")
    w = Window.partitionBy(user).orderBy(rank_col)
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
