"""Extreme amounts and stray carriage returns, with results worked out by hand."""
from strata.plans import jobs

SALES = "sls_sales int, sls_quantity int, sls_price int"


def test_repaired_sales_and_raw_dates(spark, tmp_path):
    # Lines made up for the rules: kept, recomputed amount, derived price, impossible due date.
    rows = [("A", "P", 1, 20240101, 20240102, 20240103, 6, 2, 3), ("B", "P", 1, 0, 20240102, 32154, 5, 2, 3),
            ("C", "P", 1, None, 20240102, 20600101, 9, 2, None), ("D", "P", 1, 20240230, 20240102, 0, -4, 2, 3)]
    schema = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
              "sls_ship_dt int, sls_due_dt int, " + SALES)
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "crm_sales_details.parquet"))
    read = lambda name: {tuple(r) for r in getattr(jobs, name)(spark, str(tmp_path)).collect()}
    clean = jobs.clean_sales(spark, str(tmp_path)).select("sls_ord_num", "sls_sales", "sls_price")
    assert {tuple(r) for r in clean.collect()} == {("A", 6, 3), ("B", 6, 3), ("C", 9, 4), ("D", 6, -2)}
    variant = jobs.clean_sales_price_variant(spark, str(tmp_path)).select("sls_ord_num", "sls_price")
    assert {tuple(r) for r in variant.collect()} == {("A", 3), ("B", 3), ("C", 4), ("D", 3)}
    assert read("check_raw_due_dates") == {(32154,), (20600101,), (None,)}
    repaired = jobs.sales_repair_report(spark, str(tmp_path)).select("sls_ord_num", "changed")
    assert {tuple(r) for r in repaired.collect()} == {("B", "sales"), ("C", "price"), ("D", "both")}
