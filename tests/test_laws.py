"""Invariants the queries promise, checked on the sample folder with repeated and NULL keys."""

import pytest
from pyspark.sql import functions as F

from comparison import data_dir
from strata.plans import jobs


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def star(spark, folder):
    return jobs.star(spark, folder)


def test_surrogate_keys_are_one_to_n(star):
    for dim, key in ((star.dim_customers, "customer_key"), (star.dim_products, "product_key")):
        keys = sorted(r[0] for r in dim.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_fact_has_a_row_per_sales_line_at_least(star):
    sales = star.silver["crm_sales_details"].count()
    assert star.fact_sales.count() >= sales


def test_monthly_lines_add_up_to_dated_fact_rows(spark, folder, star):
    report = jobs.monthly_sales_by_category(spark, folder)
    total = report.agg(F.sum("order_lines")).first()[0]
    assert total == star.fact_sales.filter(F.col("order_date").isNotNull()).count()


def test_category_shares_sum_to_100(spark, folder):
    shares = [r["share_pct"] for r in jobs.category_share_of_sales(spark, folder).collect()]
    assert abs(sum(shares) - 100.0) < 1e-6


def test_cost_bands_cover_every_product(spark, folder, star):
    total = jobs.product_cost_segments(spark, folder).agg(F.sum("products")).first()[0]
    assert total == star.dim_products.count()


def test_padding_both_sides_is_a_superset(spark, folder):
    leading = {tuple(r) for r in jobs.check_category_padding(spark, folder).collect()}
    both = {tuple(r) for r in jobs.check_category_padding_both(spark, folder).collect()}
    assert leading <= both


def test_cohort_offset_zero_holds_every_customer(spark, folder):
    rows = jobs.customer_cohorts(spark, folder).collect()
    by_cohort = {}
    for r in rows:
        by_cohort.setdefault(r["cohort_month"], {})[r["month_offset"]] = r["customers"]
    for offsets in by_cohort.values():
        assert offsets[0] == max(offsets.values())


def test_labels_are_never_null(spark, folder):
    customers = jobs.clean_customers(spark, folder)
    assert customers.filter(F.col("cst_marital_status").isNull()
                            | F.col("cst_gndr").isNull()).count() == 0
    assert customers.groupBy("cst_id").count().filter(F.col("count") > 1).count() == 0
    assert jobs.clean_demographics(spark, folder).filter(F.col("gen").isNull()).count() == 0
    locations = jobs.clean_locations(spark, folder)
    assert locations.filter(F.col("cntry").isNull()
                            | (F.col("cntry") != F.trim("cntry"))).count() == 0


def test_long_text_report_matches_rejects(spark, folder):
    lengths = jobs.check_field_lengths(spark, folder)
    assert lengths.filter(F.col("value_length") <= 50).count() == 0
    audit = {r["table_name"]: r for r in jobs.load_bronze(spark, folder, max_errors=10**9)
             .collect()}
    for r in audit.values():
        assert r["rows_read"] == r["rows_written"] + r["rows_rejected"]
    rejected_rows = sum(r["rows_rejected"] for r in audit.values())
    assert rejected_rows <= lengths.count()


def test_layer_counts(spark, folder):
    counts = {(r["layer"], r["table_name"]): r["rows"]
              for r in jobs.layer_row_reconciliation(spark, folder).collect()}
    assert len(counts) == 15
    for table in ("crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                  "erp_px_cat_g1v2"):
        assert counts[("silver", table)] == counts[("bronze", table)]
    assert counts[("gold", "fact_sales")] >= counts[("silver", "crm_sales_details")]


def test_top_k_keeps_ties_and_ranks(spark, folder):
    rows = jobs.top_products_by_revenue(spark, folder, k=3).collect()
    ranks = sorted(r["sales_rank"] for r in rows)
    assert ranks[0] == 1 and max(ranks) <= 3 and len(rows) >= 3
