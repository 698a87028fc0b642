"""Repurchase scores against what customers did afterwards."""

import datetime as dt

from comparison import data_dir
from pyspark.sql import functions as F

from strata.operators.repurchase import repurchase_scores
from strata.plans import jobs

CUTOFF = dt.date(2024, 7, 1)


def test_scores_beat_the_true_average_and_ignore_later_sales(spark):
    sales = jobs.clean_sales(spark, data_dir("sf0.01")).cache()
    got = {r["customer_id"]: r["probability"] for r in repurchase_scores(sales, CUTOFF).collect()}
    past = sales.filter(F.col("sls_order_dt") < F.lit(CUTOFF))
    buyers = lambda df: {r[0] for r in df.select("sls_cust_id").distinct().collect()} - {None}
    later = buyers(sales.filter(F.col("sls_order_dt").between(F.lit(CUTOFF), F.lit(dt.date(2024, 12, 31)))))
    assert set(got) == buyers(past) and len(got) >= 1000
    truth = {c: float(c in later) for c in got}
    share = sum(truth.values()) / len(truth)
    error = sum((got[c] - truth[c]) ** 2 for c in got)
    assert error <= 0.7 * sum((share - y) ** 2 for y in truth.values())
    assert {r["customer_id"]: r["probability"] for r in repurchase_scores(past, CUTOFF).collect()} == got
    sales.unpersist()


def test_few_customers(spark):
    schema = "sls_cust_id bigint, sls_order_dt date"
    # Nobody ordered before the period that rates are learnt from.
    rows = [(1, dt.date(2024, 6, 30)), (1, None), (None, dt.date(2024, 1, 1)), (2, dt.date(2024, 7, 1))]
    assert repurchase_scores(spark.createDataFrame(rows, schema), CUTOFF).collect() == [(1, 0.5)]
    assert repurchase_scores(spark.createDataFrame([], schema), CUTOFF).count() == 0
