"""Erasure of inactive customers, on customers made up for the test."""

import pytest

from strata.plans import deliveries as D
from strata.plans import warehouse as W
from strata.plans.erasure import erase_inactive_customers
from strata.schemas import FILE_NAMES
from strata.sources.warehouse import Warehouse

AS_OF, CUTOFF = "2025-01-01 00:00:00", "2022-01-01"
FILES = {
    "crm_cust_info": [
        "1,CU1,Ann,Old,S,F,2020-01-01",      # inactive
        "1,cu1 ,Ann,Older,S,F,",
        "2,CU2,Bob,Buyer,S,M,2020-01-01",    # ordered on the cutoff
        "3,CU3,Cat,New,S,F,2022-01-01",      # created on the cutoff
        "4,CU4,Dan,Gone,S,M,",               # inactive, but customer 3 has the number CU5 too
        "4,CU5,Dan,Gone,S,M,2019-01-01",
        "3,CU5,Cat,New,S,F,2019-01-01",
        ",CU1,Ann,Nobody,S,F,2024-01-01",    # without an id, under an erased number
        ",CU9,Eve,Nobody,S,F,2019-01-01",
        "1,CU1,Ann,Rejected,S,F,notadate",
        "2,CU2,Bob,Rejected,S,M,notadate"],
    "crm_sales_details": [
        "SO1,HL-1,1,20211231,20200102,20200103,10,1,10", "SO1,HL-1,1,20220230,20200102,20200103,20,2,10",
        "SO2,HL-1,2,20220101,20240102,20240103,10,1,10", "SO3,HL-1,,20240101,20240102,20240103,10,1,10",
        "SO4,HL-1,8,20200101,20240102,20240103,10,1,10",
        "SO5,HL-1,1,x,20240102,20240103,10,1,10", "SO6,HL-1,2,x,20240102,20240103,10,1,1"],
    "erp_cust_az12": ["NASCU1,1980-01-01,F", "CU2,1980-01-01,M", "nasCU4 ,1980-01-01,M", "CU5,1980-01-01,F",
                      "NASCU4,notadate,M"],
    "erp_loc_a101": ["CU-1,DE", "CU-2,DE", "CU-5,DE", "C-U4,DE,surplus"],
    "crm_prd_info": ["7,AC-HE-HL-1,Helmet,4,S,2020-01-01 00:00:00,"],
    "erp_px_cat_g1v2": ["AC_HE,Accessories,Helmets,Yes"]}


@pytest.fixture
def warehouse(spark, tmp_path):
    rows = [(1, FILE_NAMES[table], n, line) for table, body in FILES.items()
            for n, line in enumerate(["header", *body], 1)]
    lines = spark.createDataFrame(rows, "batch_id bigint, file_name string, line_no bigint, line string")
    wh = Warehouse(spark, f"{tmp_path}/wh", in_catalog=False)
    W.load_bronze_from_extracts(wh, lines, 1)
    W.load_silver(wh, AS_OF)
    W.build_gold(wh)
    W.refresh_reports(wh, AS_OF)
    return wh


def _customers(wh):
    return {tuple(r)[1:] for r in wh.read("gold", "dim_customers").collect()}


@pytest.mark.parametrize("broadcast_limit", [2_000_000, 0])
def test_erasure_reaches_every_layer(spark, warehouse, monkeypatch, broadcast_limit):
    monkeypatch.setattr("strata.operators.modeling.BROADCAST_ROW_LIMIT", broadcast_limit)
    before = _customers(warehouse)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in erase_inactive_customers(warehouse, CUTOFF, AS_OF).collect()}
    assert len(got) == 15
    assert {key: sizes for key, sizes in got.items() if sizes[0] != sizes[1] or sizes[2]} == {
        ("bronze", "crm_cust_info"): (9, 4, 0), ("silver", "crm_cust_info"): (4, 2, 0),
        ("bronze", "crm_sales_details"): (5, 5, 2), ("silver", "crm_sales_details"): (5, 5, 2),
        ("bronze", "erp_cust_az12"): (4, 2, 0), ("silver", "erp_cust_az12"): (4, 2, 0),
        ("bronze", "erp_loc_a101"): (3, 2, 0), ("silver", "erp_loc_a101"): (3, 2, 0),
        ("gold", "dim_customers"): (4, 2, 0)}
    # The others' rows are as before, and the sales of all stay.
    assert _customers(warehouse) == {row for row in before if row[0] in (2, 3)}
    assert warehouse.read("gold", "fact_sales").agg({"sales_amount": "sum"}).first()[0] == 60
    assert {r[0] for r in warehouse.read("reports", "customer_report").select("customer_number").collect()} == {"CU2"}
    # No file of the warehouse names the erased customers any more.
    for table in ("bronze/crm_cust_info", "silver/crm_cust_info", "gold/dim_customers"):
        rows = spark.read.parquet(f"{warehouse.root}/{table}")
        assert rows.select("run").distinct().count() == 1
        assert not rows.filter("to_json(struct(*)) RLIKE 'Ann|Dan'").count()
    left = sorted(r[0] for r in spark.read.parquet(warehouse.quarantine_path).select("line").collect())
    assert left == ["2,CU2,Bob,Rejected,S,M,notadate", "SO6,HL-1,2,x,20240102,20240103,10,1,1"]
    audit = warehouse.audit().filter("layer = 'erasure'").select("rows_read", "status", "error").collect()
    assert audit == [(2, "ok", None)]


def test_versions_of_other_runs_are_named_not_deleted(spark, warehouse):
    later = Warehouse(spark, warehouse.root, in_catalog=False)
    old = warehouse.current_paths()["bronze", "crm_cust_info"]
    erase_inactive_customers(later, CUTOFF, AS_OF)
    status, error = later.audit().filter("layer = 'erasure'").select("status", "error").first()
    assert status == "incomplete" and old in error and "crm_prd_info" not in error
    assert spark.read.parquet(old).count() == 9
    assert later.read("bronze", "crm_cust_info").count() == 4


def test_files_of_several_deliveries(spark, tmp_path):
    sales = "SO{},HL-1,1,20200101,20200102,20200103,10,1,10"
    folders = {}
    # Made-up files: an empty first line is the header, and a carriage return alone ends no line.
    for batch, body in {1: ["", *[sales.format(i) for i in range(9)]], 2: ["header", "header", "  ", "a\rb", ""],
                        3: ["header", sales.format(1) + "\r", "\r", "short"], 4: None}.items():
        folder = tmp_path / f"delivery{batch}"
        folder.mkdir()
        folders[batch] = str(folder)
        if body is not None:
            (folder / "sales_details.csv").write_text("".join(f"{line}\n" for line in body), newline="")
    (tmp_path / "delivery4" / "loc_a101.csv").write_text("")
    wh = Warehouse(spark, f"{tmp_path}/wh", in_catalog=False)
    # Parts of 100 bytes, so that several tasks read a file.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        got = sorted(map(tuple, D.load_file_deliveries(wh, folders, max_errors=2).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    name = "crm_sales_details"
    assert got == [(1, name, 9, 9, 0, "ok", 9), (2, name, 3, 0, 3, "failed", 9), (3, name, 2, 1, 1, "ok", 1),
                   (4, "erp_loc_a101", 0, 0, 0, "ok", 0)]
    rejects = spark.read.parquet(wh.quarantine_path).select("batch_id", "file_name", "line").collect()
    assert sorted(map(tuple, rejects)) == [(2, "sales_details.csv", "  "), (2, "sales_details.csv", "a\rb"),
                                           (2, "sales_details.csv", "header"), (3, "sales_details.csv", "short")]
