"""Approximate aggregates for dashboards at scale, each with a stated error bound.

All three run as ordinary distributed aggregations with fixed-size
per-group state (HyperLogLog++, a quantile summary, a frequent-items
summary), so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import match_key

# Relative standard deviation asked of HyperLogLog++; three deviations stay within 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy; the rank error is at most orders / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per order month of cleansed sales: exact line count and estimated distinct customers."""
    dated = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return (dated.groupBy(F.trunc("sls_order_dt", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_lines"),
                 F.approx_count_distinct("sls_cust_id", rsd).cast("double")
                 .alias("approx_customers")))


def approx_order_value_quantiles(sales: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile order value per order year (bounded rank error).

    Lines are first summed per order (partial aggregation absorbs large
    orders); an order's year is that of its earliest dated line.
    """
    orders = (sales.groupBy("sls_ord_num")
              .agg(F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("value"),
                   F.min("sls_order_dt").alias("first_date")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(F.year("first_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("year", "orders",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))


def approx_heavy_products(raw_sales: DataFrame, min_share: float = 0.01,
                          candidate_support: float = 0.005) -> DataFrame:
    """Product keys on at least ``min_share`` of all sales lines, with their line counts.

    A frequent-items pass (one summary of about 1/support counters per task)
    yields every key above ``candidate_support`` plus possibly some below it;
    one more pass counts those few candidates exactly, together with the
    total, so the estimates are exact and no key under the share survives.
    """
    keys = raw_sales.select(match_key("sls_prd_key").alias("product_key"))
    found = keys.filter(F.col("product_key").isNotNull()).stat.freqItems(
        ["product_key"], candidate_support).collect()
    candidates = [k for k in (found[0][0] if found else []) if k is not None]
    bucket = (F.when(F.col("product_key").isin(candidates), F.col("product_key"))
              if candidates else F.lit(None).cast("string"))
    counts = keys.groupBy(bucket.alias("product_key")).agg(F.count(F.lit(1)).alias("lines"))
    # At most one row per candidate plus one, so one window partition over them is bounded.
    total = F.sum("lines").over(Window.partitionBy(F.lit(0)))
    return (counts.select("product_key", "lines", total.alias("total"))
            .filter(F.col("product_key").isNotNull()
                    & (F.col("lines") >= F.lit(min_share) * F.col("total")))
            .select("product_key", F.col("lines").cast("double").alias("approx_lines")))



# Reference SQL (DuckDB dialect): keys on at least 1% of all lines, with exact counts,
# which the frequent-items candidates followed by exact counting reproduce.
APPROX_HEAVY_PRODUCTS_SQL = """
SELECT upper(rtrim(sls_prd_key, ' ')) AS product_key, CAST(count(*) AS DOUBLE) AS approx_lines
FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL
GROUP BY upper(rtrim(sls_prd_key, ' '))
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details)
"""
