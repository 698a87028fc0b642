"""Cube, margin and customer scores on small made-up tables, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import reports as R
from strata.operators.forecast import forecast_sales

D = dt.date
FACT = "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int"


def test_sales_cube(spark):
    fact = spark.createDataFrame([
        ("A", 1, 1, D(2023, 5, 1), 10, 1), ("A", 2, 1, D(2023, 5, 1), 20, None), ("B", 1, 2, D(2024, 1, 1), 5, 3),
        ("C", None, None, D(2024, 2, 1), None, 1), ("D", 1, 1, None, 99, 9)], FACT)
    products = spark.createDataFrame([(1, "Bikes"), (2, "bikes ")], "product_key long, category string")
    customers = spark.createDataFrame([(1, "France"), (2, None)], "customer_key long, country string")
    rows = [tuple(r) for r in R.sales_cube(fact, products, customers).collect()]
    assert len({r[:5] + ((r[5] or "").strip().lower(),) for r in rows}) == len(rows)
    assert (False, False, False, None, None, None, 3, 2, 35, 5) in rows
    assert {r[3:] for r in rows if r[:3] == (True, False, False)} == {
        (2023, None, None, 1, 1, 30, 1), (2024, None, None, 2, 1, 5, 4)}
    assert {r[4:5] + r[6:] for r in rows if r[:3] == (False, True, False)} == {
        ("France", 1, 1, 30, 1), (None, 2, 1, 5, 4)}
    for split in {r[:3] for r in rows}:
        assert sum(r[8] for r in rows if r[:3] == split) == 35


def test_margin_uses_the_version_valid_on_the_day(spark):
    versions = spark.createDataFrame([
        (1, "P-1", 10, D(2023, 1, 1), D(2023, 12, 31)), (2, "p-1 ", 20, D(2024, 1, 1), None),
        (3, "Q", 7, None, None), (4, "Q", 9, None, None)],
        "prd_id long, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date")
    sales = spark.createDataFrame([
        ("P-1", D(2023, 12, 31), 100, 2), ("P-1", D(2024, 1, 1), 100, 2), ("P-1", D(2022, 1, 1), 50, 1),
        ("q", D(2024, 1, 9), None, 3), ("q", D(2024, 1, 9), 30, None), (None, D(2024, 1, 2), 8, 1),
        ("P-1", None, 1, 1)], "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    got = sorted(tuple(r) for r in R.monthly_margin_as_sold(sales, versions).collect())
    assert got == [(D(2022, 1, 1), 1, 1, 50, 0, 0, 0), (D(2023, 12, 1), 1, 0, 100, 100, 20, 80),
                   (D(2024, 1, 1), 4, 1, 138, 130, 67, 63)]


def test_scores_count_the_strictly_worse(spark, monkeypatch):
    rows = [(f"O{i}-{n}", 1, i, D(2024, 12, 31 - i), 10 * i, 1) for i in range(10) for n in range(1 + i // 5)]
    fact = spark.createDataFrame(rows + [("X", 1, 77, None, 5, 1), ("Y", 1, None, D(2024, 1, 1), 5, 1)], FACT)
    want = {(i, 1 + i, 1 + i // 5, 10 * i * (1 + i // 5), 1 + 5 * (9 - i) // 10, 1 if i < 5 else 3, 1 + 5 * i // 10)
            for i in range(10)}
    for floor in (10**6, 0):
        monkeypatch.setattr("strata.operators.skew.HOT_KEY_MIN_ROWS", floor)
        assert {tuple(r) for r in R.customer_rfm_scores(fact, "2025-01-01 00:00:00").collect()} == want


def test_sales_cube_repeats_no_lines_per_subtotal(spark):
    fact = spark.createDataFrame(
        [("A", 1, 1, dt.date(2024, 1, 1), 5, 1), ("A", 2, 1, dt.date(2024, 1, 1), 6, 1),
         (None, 1, None, dt.date(2023, 1, 1), 7, 1), ("B", None, 2, dt.date(2023, 1, 1), None, 2)],
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "sales_amount int, quantity int")
    products = spark.createDataFrame([(1, "Bikes"), (2, "bikes ")], "product_key bigint, category string")
    customers = spark.createDataFrame([(1, "France"), (2, None)], "customer_key bigint, country string")
    cube = R.sales_cube(fact, products, customers)
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert rows[False, False, False, None, None, None] == (2, 2, 18, 5)
    assert rows[False, False, True, None, None, "Bikes"] == (1, 1, 18, 3)
    assert rows[True, False, False, 2023, None, None] == (1, 1, 7, 3)
    # Only the few sums per spelling are copied for every subtotal.
    assert cube._jdf.queryExecution().optimizedPlan().toString().count("Expand ") == 1


def test_forecast_computes_the_months_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(amount):
        seen.add(1)
        return amount

    months = spark.createDataFrame([(dt.date(2023, m, 1), "Bikes", 10 * m) for m in range(1, 13)],
                                   "month date, category string, sales_amount bigint")
    monthly = months.withColumn("sales_amount", F.udf(counted, "bigint")("sales_amount"))
    assert forecast_sales(monthly, "2024-01-01", 2).count() == 2
    assert seen.value == 12
