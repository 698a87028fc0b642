"""Gap-free surrogate keys: exact, repeatable, and indifferent to partitioning and skew."""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.modeling import number_rows
from strata.operators.reports import top_k_with_ties


def _data(spark, n=5000):
    # A third of the rows share one leading key; NULLs and exact repeats included.
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.col("id") % 500).alias("k"),
        (F.col("id") % 13).cast("string").alias("v"))
    return df.unionByName(df.limit(50))


def test_keys_are_global_row_numbers(spark):
    df = _data(spark).repartition(7)
    keyed = number_rows(df, ["k", "v"], "key")
    got = sorted((r["key"], r["k"], r["v"]) for r in keyed.df.collect())
    assert keyed.rows == len(got) == df.count()
    assert [g[0] for g in got] == list(range(1, len(got) + 1))
    expected = df.select(F.row_number().over(
        Window.orderBy(F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first())).alias("key"),
        "k", "v")
    assert got == sorted((r["key"], r["k"], r["v"]) for r in expected.collect())


def test_keys_are_stable_across_reads_and_partitionings(spark):
    df = _data(spark)
    a = number_rows(df.repartition(3), ["k", "v"], "key").df
    b = number_rows(df.repartition(11), ["k", "v"], "key").df
    first = sorted(tuple(r) for r in a.collect())
    assert first == sorted(tuple(r) for r in a.collect())
    assert first == sorted(tuple(r) for r in b.collect())


def test_empty_input(spark):
    keyed = number_rows(spark.createDataFrame([], "k int"), ["k"], "key")
    assert keyed.rows == 0 and keyed.df.count() == 0


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9, 9, 8, 7, 7, 7, 1, 0])],
                               "id int, total long")
    got = sorted((r["id"], r["sales_rank"]) for r in top_k_with_ties(df, "total", 4).collect())
    assert got == [(0, 1), (1, 1), (2, 3), (3, 4), (4, 4), (5, 4)]
    assert top_k_with_ties(df, "total", 1).count() == 2


def test_salted_lookup_equals_plain_join(spark):
    from strata.operators.modeling import hot_keys, lookup

    # A third of the probe rows share one key; the lookup side has a repeated key too.
    probe = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(
            (F.col("id") % 50).cast("string")).alias("k"), F.col("id"))
    probe = probe.unionByName(spark.createDataFrame([(None, -1)], "k string, id long"))
    dim = spark.createDataFrame(
        [("HOT", 1), ("HOT", 2), ("7", 3), ("8", 4), (None, 5)], "k string, v long")
    assert "HOT" in hot_keys(probe, "k", min_rows=0)
    assert hot_keys(probe, "k", min_rows=10**6) == []
    from strata.operators import skew
    skew.HOT_KEY_MIN_ROWS, saved = 0, skew.HOT_KEY_MIN_ROWS
    try:
        salted = lookup(probe, dim, F.col("k"), F.col("k"), [F.col("v")], other_rows=5, limit=0)
        salted = salted.cache()
        salted.count()
    finally:
        skew.HOT_KEY_MIN_ROWS = saved
    plain = probe.join(dim.filter(F.col("k").isNotNull()), "k", "left")
    key = lambda r: (r["id"], r["v"] if r["v"] is not None else -1)
    assert sorted(map(key, salted.collect())) == sorted(map(key, plain.collect()))


def test_split_window_equals_plain_window(spark):
    from strata.operators.skew import lead_within_key

    # Made-up versions: key "H" holds most rows, with NULL and repeated starts.
    rows = [("H", i % 40 if i % 17 else None, i % 3) for i in range(400)]
    rows += [("a", 5, 1), ("a", 2, 2), ("b", None, 1), (None, 3, 1), (None, 1, 2)]
    df = spark.createDataFrame(rows, "k string, start long, id long")
    order = ["start", "id"]
    from strata.operators import skew
    assert "H" in skew.hot_keys(df.withColumn("_k", F.col("k")), "_k", 0.05, 0)
    skew.HOT_KEY_MIN_ROWS, saved = 0, skew.HOT_KEY_MIN_ROWS
    try:
        split = lead_within_key(df, F.col("k"), order, "start", "next", share=0.05, ranges=4)
    finally:
        skew.HOT_KEY_MIN_ROWS = saved
    plain = df.withColumn("next", F.lead("start").over(
        Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in order])))
    # Equal rows (same key, start and id) are interchangeable, so compare multisets.
    as_rows = lambda d: sorted(map(tuple, d.select("k", "start", "id", "next").collect()),
                               key=repr)
    assert as_rows(split) == as_rows(plain)


def test_split_rank_equals_plain_rank(spark):
    from strata.operators.skew import rank_within_key

    # Made-up totals: key "H" holds most rows, with ties and a NULL value.
    rows = [("H", (i * 7) % 50, i) for i in range(300)] + [("H", None, 999)]
    rows += [("a", 5, 1000), ("a", 5, 1001), ("a", 1, 1002), (None, 3, 1003)]
    df = spark.createDataFrame(rows, "k string, v long, id long")
    from strata.operators import skew
    skew.HOT_KEY_MIN_ROWS, saved = 0, skew.HOT_KEY_MIN_ROWS
    try:
        split = rank_within_key(df, F.col("k"), "v", "r", share=0.05, ranges=5)
    finally:
        skew.HOT_KEY_MIN_ROWS = saved
    plain = df.withColumn("r", F.rank().over(
        Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last())))
    assert sorted(map(tuple, split.select("id", "r").collect())) == \
        sorted(map(tuple, plain.select("id", "r").collect()))


def test_rows_without_a_key_are_spread(spark):
    from strata.operators.skew import salted_left_join

    left = spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.col("id") % 7).alias("k"), "id")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "d")], "k bigint, v string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for hot in ([], [1]):
            joined = salted_left_join(left, right, "k", hot)
            assert sorted(map(tuple, joined.collect()), key=repr) == sorted(
                map(tuple, left.join(right, "k", "left").collect()), key=repr)
            places = joined.select("k", F.spark_partition_id().alias("place")).collect()
            sizes = Counter(r["place"] for r in places if r["k"] is None)
            assert len(sizes) == 4 and max(sizes.values()) < 1500
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
