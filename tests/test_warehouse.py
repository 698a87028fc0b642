"""Versioned loads: audit rows, idempotent refresh, failures that keep the last good tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparison import data_dir
from strata.plans import warehouse as W
from strata.sources.tables import read_extract_tables
from strata.sources.warehouse import LoadFailed, Warehouse

AS_OF = "2025-01-01 00:00:00"


def _contents(wh, layer, table):
    return sorted((tuple(r) for r in wh.read(layer, table).collect()), key=repr)


@pytest.fixture(scope="module")
def refreshed(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    tables = read_extract_tables(spark, data_dir("sf0.001"))
    entries = W.refresh_warehouse(wh, tables, AS_OF, max_errors=10)
    return wh, tables, entries


def test_refresh_audit(refreshed):
    wh, tables, entries = refreshed
    assert [(e.layer, e.table_name) for e in entries][:2] == [("bronze", "crm_cust_info"),
                                                             ("bronze", "crm_prd_info")]
    assert len(entries) == 15 and all(e.status == "ok" for e in entries)
    for e in entries:
        if e.layer == "bronze":
            assert e.rows_read == e.rows_written + e.rows_rejected
    silver = {e.table_name: e for e in entries if e.layer == "silver"}
    assert silver["crm_sales_details"].rows_written == silver["crm_sales_details"].rows_read
    gold = {e.table_name: e for e in entries if e.layer == "gold"}
    assert gold["fact_sales"].rows_written >= silver["crm_sales_details"].rows_written
    keys = sorted(r[0] for r in wh.read("gold", "dim_customers").select("customer_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_rerun_is_idempotent(refreshed):
    wh, tables, _ = refreshed
    before = {(l, t): _contents(wh, l, t) for (l, t) in wh.current_paths()}
    W.refresh_warehouse(wh, tables, AS_OF, max_errors=10)
    after = {(l, t): _contents(wh, l, t) for (l, t) in wh.current_paths()}
    assert before == after


def test_failed_load_keeps_previous_tables(spark, refreshed):
    wh, tables, _ = refreshed
    before = wh.current_paths()
    broken = dict(tables)
    broken["erp_loc_a101"] = tables["erp_loc_a101"].withColumn(
        "cntry", F.raise_error(F.lit("made-up failure for the test")).cast("string"))
    with pytest.raises(LoadFailed) as failure:
        W.refresh_warehouse(wh, broken, AS_OF, max_errors=10)
    statuses = {(e.layer, e.table_name): e.status for e in failure.value.entries}
    assert statuses[("bronze", "erp_loc_a101")] == "failed"
    assert statuses[("bronze", "crm_cust_info")] == "ok"
    assert wh.current_paths() == before
    audit = wh.audit().filter(F.col("status") == "failed")
    assert "made-up failure for the test" in audit.first()["error"]


@pytest.mark.parametrize("stage", ["load_silver", "build_gold", "run_quality_checks"])
def test_stopped_refresh_changes_nothing_for_readers(spark, refreshed, monkeypatch, stage):
    wh, tables, _ = refreshed
    before = {k: _contents(wh, *k) for k in wh.current_paths()}
    fewer = {name: df.limit(40) for name, df in tables.items()}

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(W, stage, stopped)
    with pytest.raises(RuntimeError):
        W.refresh_warehouse(wh, fewer, AS_OF, max_errors=10)
    reader = Warehouse(spark, wh.root)
    assert {k: _contents(reader, *k) for k in reader.current_paths()} == before


def test_private_warehouse_leaves_the_catalog_alone(spark):
    standing = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    standing.refresh_table(spark.createDataFrame([(1,)], "x int"), "silver", "shared_name")
    private = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"), in_catalog=False)
    private.refresh_table(spark.createDataFrame([(2,)], "x int"), "silver", "shared_name")
    assert spark.sql("SELECT x FROM silver.shared_name").first()[0] == 1


def test_too_many_rejects_fail_only_that_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    tables = read_extract_tables(spark, data_dir("sf0.001"))
    tables["erp_loc_a101"] = tables["erp_loc_a101"].withColumn("cntry", F.lit("x" * 51))
    with pytest.raises(LoadFailed) as failure:
        W.load_bronze(wh, tables, max_errors=10)
    by_table = {e.table_name: e for e in failure.value.entries}
    assert by_table["erp_loc_a101"].status == "failed"
    assert by_table["erp_loc_a101"].rows_written == 0
    assert by_table["erp_loc_a101"].rows_rejected == by_table["erp_loc_a101"].rows_read
    assert by_table["crm_sales_details"].status == "ok"
    with pytest.raises(LookupError):
        wh.read("bronze", "erp_loc_a101")


def test_strict_dates_fail_the_sales_load(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    tables = read_extract_tables(spark, data_dir("sf0.001"))
    tables["crm_sales_details"] = tables["crm_sales_details"].limit(3).withColumns(
        {name: F.lit(20230228) for name in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")})
    W.load_bronze(wh, tables, max_errors=1000)
    W.load_silver(wh, AS_OF, strict_dates=True)
    before = _contents(wh, "silver", "crm_sales_details")
    # 30 February, made up for the test.
    tables["crm_sales_details"] = tables["crm_sales_details"].withColumn("sls_due_dt", F.lit(20230230))
    W.load_bronze(wh, tables, max_errors=1000)
    with pytest.raises(LoadFailed) as failure:
        W.load_silver(wh, AS_OF, strict_dates=True)
    failed = [e for e in failure.value.entries if e.status != "ok"]
    assert [e.table_name for e in failed] == ["crm_sales_details"] and "calendar" in failed[0].error
    assert _contents(wh, "silver", "crm_sales_details") == before
    W.load_silver(wh, AS_OF)
    assert {r[0] for r in wh.read("silver", "crm_sales_details").select("sls_due_dt").collect()} == {None}


def test_loads_of_one_run_keep_all_rejects(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    for letter in "xy":
        rejects = spark.createDataFrame([(letter, "made up for the test")], "record string, reason string")
        assert wh.quarantine(rejects, "bronze", "crm_cust_info") == 1
    assert {r["record"] for r in spark.read.parquet(wh.quarantine_path).collect()} == {"x", "y"}


def test_publish_model(spark, refreshed):
    wh, _, _ = refreshed
    cols = W.publish_model(wh).collect()
    assert len(cols) == 30
    dim = [(r["column_name"], r["data_type"]) for r in cols if r["relation"] == "dim_products"]
    assert dim[0] == ("product_key", "bigint") and dim[-1] == ("start_date", "date")
    assert spark.sql("SELECT count(*) FROM gold.fact_sales").first()[0] == \
        wh.read("gold", "fact_sales").count()
    described = spark.sql("DESCRIBE TABLE gold.dim_customers").collect()
    assert all(r["comment"] for r in described if not r["col_name"].startswith("#"))


def test_refresh_table_replaces_or_keeps(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    wh.refresh_table(spark.createDataFrame([(1,), (2,)], "x int"), "silver", "demo")
    assert sorted(r[0] for r in wh.read("silver", "demo").collect()) == [1, 2]
    wh.start_run()
    broken = spark.createDataFrame([(3,)], "x int").withColumn(
        "x", F.raise_error(F.lit("made-up failure for the test")).cast("int"))
    with pytest.raises(Exception):
        wh.refresh_table(broken, "silver", "demo")
    assert sorted(r[0] for r in wh.read("silver", "demo").collect()) == [1, 2]
    assert spark.sql("SELECT count(*) FROM silver.demo").first()[0] == 2
    wh.start_run()
    wh.refresh_table(spark.createDataFrame([(4,)], "x int"), "silver", "demo")
    assert [r[0] for r in spark.sql("SELECT x FROM silver.demo").collect()] == [4]


def test_versions_are_stored_compactly(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"), in_catalog=False)
    path, rows = wh.write_version(spark.range(3).coalesce(1), "silver", "t")
    assert rows == 3
    assert [f for f in os.listdir(path) if ".zst" in f and f.endswith(".parquet")]
