"""Skew handling: finding hot keys and spreading their rows over several tasks.

A hot key is one that may hold a large share of a table's rows; one of
them could hold a third. Joins salt such keys. Ordered per-key windows
split them into value ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Probe-side keys on at least this share of rows are treated as hot, and
# their rows are spread over this many salt buckets in a shuffled lookup.
HOT_KEY_SHARE = 0.01
SALT_BUCKETS = 32

# A hot key must also hold at least this many rows: a smaller group fits one
# task comfortably, and splitting it would only add work.
HOT_KEY_MIN_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, share: float | None = None,
             min_rows: int | None = None) -> list:
    """Keys of ``df`` that may hold at least ``share`` of its rows and hold at
    least ``min_rows`` rows.

    A frequent-items summary (about 1/share counters per task) proposes every
    key above the share, possibly with a few lighter ones; the candidates are
    then counted exactly. At most about 1/share keys reach the driver.
    """
    share = HOT_KEY_SHARE if share is None else share
    min_rows = HOT_KEY_MIN_ROWS if min_rows is None else min_rows
    present = df.select(key).filter(F.col(key).isNotNull())
    found = present.stat.freqItems([key], share).collect()
    candidates = [k for k in (found[0][0] if found else []) if k is not None]
    if not candidates:
        return []
    counts = (present.filter(F.col(key).isin(candidates))
              .groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect())
    return [r[0] for r in counts if r["n"] >= min_rows]


def salted_left_join(left: DataFrame, right: DataFrame, key: str, hot: list,
                     buckets: int = SALT_BUCKETS) -> DataFrame:
    """Left join on ``key`` that spreads each hot key, and the rows without a key, over ``buckets`` tasks.

    Rows of the left side with a hot key get a salt from a hash of the whole
    row (the same on every recomputation); right rows of hot keys are copied
    once per salt. Every left row still meets exactly the right rows of its
    key, so the result equals the plain left join. NULL matches nothing, so its
    rows need no copies.
    """
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.withColumn(
        "_salt", F.when(is_hot | F.col(key).isNull(), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    # Never a plain literal, which the planner would take out of the join's keys.
    salted_right = right.withColumn("_salt", F.explode(salts))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")


# Hot keys of an ordered per-key window are split into this many value ranges.
SPLIT_RANGES = 64


def range_bucket(value: Column, boundaries: list) -> Column:
    """Index of the value range holding ``value`` (0 below the first boundary); NULL gives -1."""
    bucket = F.lit(0)
    for b in boundaries:
        bucket = bucket + F.when(value >= F.lit(b), 1).otherwise(0)
    return F.when(value.isNull(), F.lit(-1)).otherwise(bucket)


def lead_within_key(df: DataFrame, key: Column, order_cols: list[str], value: str,
                    out: str, share: float | None = None,
                    ranges: int | None = None) -> DataFrame:
    """Add ``out``: the ``value`` of the next row of the same key, in ``order_cols`` order
    (ascending, NULLs first); NULL for a key's last row.

    Ordinary keys use one window partition each. Keys that may hold at least
    ``share`` of the rows are cut into value ranges of the first order
    column, which must be numeric or a timestamp. The boundaries come from
    one quantile pass and are used as literals, so recomputation is
    deterministic. Each range is ordered in its own task, and a range's last
    row takes the first value of the next non-empty range of its key.
    """
    share = HOT_KEY_SHARE if share is None else share
    ranges = SPLIT_RANGES if ranges is None else ranges
    lead_col = order_cols[0]
    keyed = df.withColumn("_key", key)
    hot = hot_keys(keyed, "_key", share)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    if not hot:
        return keyed.withColumn(
            out, F.lead(value).over(Window.partitionBy("_key").orderBy(*order))).drop("_key")
    numeric = F.unix_micros(F.col(lead_col).cast("timestamp")) if dict(df.dtypes)[lead_col] in (
        "timestamp", "timestamp_ntz") else F.col(lead_col).cast("double")
    sample = keyed.filter(F.col("_key").isin(hot)).select(numeric.alias("_v")).dropna()
    probs = [i / ranges for i in range(1, ranges)]
    boundaries = sorted(set(sample.approxQuantile("_v", probs, 0.001)))
    split = keyed.withColumn("_range", F.when(F.col("_key").isin(hot),
                                              range_bucket(numeric, boundaries))
                             .otherwise(F.lit(0)))
    w = Window.partitionBy("_key", "_range").orderBy(*order)
    within = split.withColumns({"_next": F.lead(value).over(w),
                                "_is_last": F.lead(F.lit(1)).over(w).isNull()})
    # First value of every range of the hot keys: at most (1/share) keys times
    # (ranges + 1) rows, a proven bound, so it is broadcast back.
    heads = (split.filter(F.col("_key").isin(hot)).groupBy("_key", "_range")
             .agg(F.min_by(F.col(value), F.struct(*[F.col(c) for c in order_cols])).alias("_head")))
    heads = heads.withColumn("_next_head", F.lead("_head").over(
        Window.partitionBy("_key").orderBy("_range"))).drop("_head")
    joined = within.join(F.broadcast(heads), ["_key", "_range"], "left")
    return (joined.withColumn(out, F.when(F.col("_is_last"), F.col("_next_head"))
                              .otherwise(F.col("_next")))
            .drop("_key", "_range", "_next", "_is_last", "_next_head"))


def rank_within_key(df: DataFrame, key: Column, value: str, out: str,
                    share: float | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the rank of ``value`` within its key, highest first, ties sharing
    a rank and the next rank skipping (NULL values rank last).

    Ordinary keys rank in one window partition each. Keys that may hold at
    least ``share`` of the rows are cut into value ranges. Each range ranks
    its rows locally, and the rows of the same key in higher ranges are added
    as an offset. Equal values always share a range, so ties stay exact.
    """
    share = HOT_KEY_SHARE if share is None else share
    ranges = SPLIT_RANGES if ranges is None else ranges
    keyed = df.withColumn("_key", key)
    hot = hot_keys(keyed, "_key", share)
    desc = F.col(value).desc_nulls_last()
    if not hot:
        return keyed.withColumn(
            out, F.rank().over(Window.partitionBy("_key").orderBy(desc))).drop("_key")
    sample = keyed.filter(F.col("_key").isin(hot)).select(F.col(value).cast("double").alias("_v"))
    probs = [i / ranges for i in range(1, ranges)]
    boundaries = sorted(set(sample.dropna().approxQuantile("_v", probs, 0.001)))
    split = keyed.withColumn("_range", F.when(F.col("_key").isin(hot),
                                              range_bucket(F.col(value), boundaries))
                             .otherwise(F.lit(0)))
    local = split.withColumn("_local", F.rank().over(
        Window.partitionBy("_key", "_range").orderBy(desc)))
    # Rows per range of the hot keys: at most (1/share) keys times (ranges + 1),
    # a proven bound, so the offsets are broadcast back.
    counts = (split.filter(F.col("_key").isin(hot)).groupBy("_key", "_range")
              .agg(F.count(F.lit(1)).alias("_n")))
    higher = Window.partitionBy("_key").orderBy(F.desc("_range")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(higher), F.lit(0))) \
        .drop("_n")
    joined = local.join(F.broadcast(offsets), ["_key", "_range"], "left")
    return (joined.withColumn(out, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int"))
            .drop("_key", "_range", "_local", "_offset"))
