"""Approximate aggregates against exact answers on the sample tables."""

import math

from pyspark.sql import functions as F

from comparison import data_dir
from strata.functions import match_key
from strata.operators import sketches
from strata.plans import jobs


def test_distinct_customers_within_five_percent(spark):
    sales = jobs.clean_sales(spark, data_dir("sf0.01"))
    approx = {r["month"]: r for r in sketches.approx_distinct_customers_by_month(sales).collect()}
    exact = (sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
             .groupBy(F.trunc("sls_order_dt", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sls_cust_id").alias("d")))
    for r in exact.collect():
        got = approx[r["month"]]
        assert got["order_lines"] == r["n"]
        assert abs(got["approx_customers"] - r["d"]) <= 0.05 * r["d"]


def test_order_value_quantiles_within_rank_error(spark):
    sales = jobs.clean_sales(spark, data_dir("sf0.01"))
    got = {r["year"]: r for r in sketches.approx_order_value_quantiles(sales).collect()}
    orders = (sales.groupBy("sls_ord_num")
              .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("v"),
                   F.min("sls_order_dt").alias("d"))
              .select(F.year("d").alias("year"), "v").collect())
    by_year = {}
    for r in orders:
        by_year.setdefault(r["year"], []).append(r["v"])
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[year][col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_heavy_products(spark):
    raw = jobs.read_table(spark, data_dir("sf0.01"), "crm_sales_details")
    got = {r["product_key"]: r["approx_lines"] for r in sketches.approx_heavy_products(raw).collect()}
    total = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy(match_key("sls_prd_key")).count().collect()
             if r[0] is not None}
    for key, n in exact.items():
        share = n / total
        if share >= 0.01:
            assert abs(got[key] - n) <= 0.02 * n
        if share < 0.005:
            assert key not in got
