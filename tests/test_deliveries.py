"""Series of deliveries: merges, failed files, strict dates and the stream of current orders."""

import datetime as dt
import itertools
import shutil

import pytest
from pyspark.sql import functions as F

from strata.operators import reports
from strata.plans import deliveries as D
from strata.plans import warehouse as W
from strata.schemas import FILE_NAMES, TABLE_OF_FILE
from strata.sources.warehouse import Warehouse

AS_OF = "2025-01-01 00:00:00"
LINES = "batch_id bigint, file_name string, line_no bigint, line string"

# Deliveries made up for the tests: file contents without their headers.
CUSTOMERS = {1: ["1,CU1,Ann,Lee,S,F,2024-01-01", ",CU9,No,Id,S,F,2024-01-01"],
             2: ["1,CU1,Ann,Lee,M,F,2024-02-01", "2,CU2,Bob,Ray,S,M,2024-02-01", ",CU9,No,Id,S,F,2024-01-01"]}
SALES = {1: ["SO1,P1,1,20240101,20240102,20240103,10,1,10", "SO1,P2,1,20240101,20240102,20240103,20,2,10",
             "SO2,P1,2,20240105,20240106,20240107,10,1,10", ",P1,2,20240105,20240106,20240107,7,1,7", "too,short"],
         2: ["SO1,P1,1,20240101,20240102,20240103,30,3,10", "SO1,P1,1,20240101,20240102,20240103,30,3,10",
             "SO3,P1,2,20240230,20240306,20240307,10,1,10"],
         3: ["SO3,P2,2,20240301,20240306,20240307,,2,6", "so1,P1,1,0,20240102,20240103,5,1,5"]}


def lines(spark, files, batches=None):
    rows = [(batch, FILE_NAMES[table], n, line)
            for table, deliveries in files.items() for batch, body in deliveries.items()
            if batches is None or batch in batches for n, line in enumerate(["header", *body], 1)]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture
def warehouse(spark, tmp_path):
    numbers = itertools.count()
    return lambda **options: Warehouse(spark, f"{tmp_path}/wh{next(numbers)}", in_catalog=False, **options)


def _bronze(wh, table):
    return sorted(map(tuple, wh.read("bronze", table).collect()), key=repr)


def test_merging_one_by_one_equals_all_at_once(spark, warehouse):
    files = {"crm_cust_info": CUSTOMERS, "crm_sales_details": SALES}
    at_once, one_by_one = warehouse(), warehouse()
    D.merge_deliveries(at_once, lines(spark, files))
    for batch in (1, 2, 3):
        D.merge_deliveries(one_by_one, lines(spark, files, [batch]))
    for table in TABLE_OF_FILE.values():
        assert _bronze(at_once, table) == _bronze(one_by_one, table)
    assert [(r[0], r[4]) for r in _bronze(at_once, "crm_cust_info")] == [(1, "M"), (2, "S"), (None, "S"), (None, "S")]
    assert [(r[0], r[6]) for r in _bronze(at_once, "crm_sales_details")] == [
        ("SO1", 30), ("SO1", 30), ("SO2", 10), ("SO3", None), ("so1", 5), (None, 7)]
    assert spark.read.parquet(at_once.quarantine_path).select("line").collect() == [("too,short",)]


def test_changed_records(spark):
    files = {"crm_cust_info": {**CUSTOMERS, 4: CUSTOMERS[2][::-1]}, "crm_sales_details": {**SALES, 4: SALES[1][::-1]}}
    # The same rows with an empty field in another place, and one copy of a line less.
    files["crm_sales_details"][5] = ["SO3,,2,20240301,20240306,20240307,,2,6", *SALES[2][:1]]
    files["crm_sales_details"][6] = ["SO3,2,,20240301,20240306,20240307,,2,6", *SALES[2][:2]]
    got = {}
    for batch, table, key, change, previous in D.changed_records(lines(spark, files)).collect():
        got.setdefault((table, key), []).append((batch, change, previous))
    assert {k: sorted(v) for k, v in got.items()} == {
        ("crm_cust_info", "1"): [(1, "new", None), (2, "changed", 1)],
        ("crm_cust_info", "2"): [(2, "new", None)],
        ("crm_sales_details", "SO1"): [(1, "new", None), (2, "changed", 1), (4, "changed", 2), (5, "changed", 4),
                                       (6, "changed", 5)],
        ("crm_sales_details", "SO2"): [(1, "new", None)],
        ("crm_sales_details", "SO3"): [(2, "new", None), (3, "changed", 2), (5, "changed", 3), (6, "changed", 5)],
        ("crm_sales_details", "so1"): [(3, "new", None)]}


def test_failed_files_keep_the_last_good_delivery(spark, warehouse):
    bad = ["1,2"] * 3
    files = {"crm_sales_details": {1: bad, 2: SALES[1], 3: bad, 4: bad}, "crm_cust_info": {2: CUSTOMERS[1]}}
    wh = warehouse()
    D.load_each_delivery(wh, lines(spark, files), max_errors=2)
    got = sorted(map(tuple, D.load_failures(wh).collect()))
    assert [r[:4] + r[5:] for r in got] == [(1, "crm_sales_details", 3, 3, None), (3, "crm_sales_details", 3, 3, 2),
                                           (4, "crm_sales_details", 3, 3, 2)]
    assert all("3 rejected lines" in r[4] for r in got)
    assert len(_bronze(wh, "crm_sales_details")) == 4


def test_strict_load_refuses_impossible_dates(spark, warehouse):
    wh = warehouse()
    got = D.load_sales_strictly(wh, lines(spark, {"crm_sales_details": SALES}), AS_OF)
    assert sorted(map(tuple, got.collect())) == [
        (1, 4, 0, "ok", 1, 47), (2, 3, 1, "failed", 1, 47), (3, 2, 0, "ok", 3, 17)]
    assert wh.audit().filter("status = 'failed'").select("batch_id", "error").collect() == [
        (2, "1 dates are not in the calendar")]


@pytest.mark.parametrize("load", [D.load_each_delivery, D.load_sales_strictly])
def test_every_delivered_line_is_read_once(spark, warehouse, load):
    reads = spark.sparkContext.accumulator(0)

    def read(line):
        reads.add(1)
        return line

    delivered = lines(spark, {"crm_sales_details": SALES})
    load(warehouse(), delivered.withColumn("line", F.udf(read).asNondeterministic()("line")))
    assert reads.value == delivered.count()


# Of SO1 the second delivery counts; "so1" is another order, and the line without a number is none.
CURRENT = [("SO1", 2, 2, dt.date(2024, 1, 1), 60, 6), ("SO2", 1, 1, dt.date(2024, 1, 5), 10, 1),
           ("SO3", 3, 1, dt.date(2024, 3, 1), 12, 2), ("so1", 3, 1, None, 5, 1)]


def test_history_sees_changed_contents_and_storage_stays_level(spark, warehouse):
    wh = warehouse(fingerprints=True)
    rows = [(1, "a"), (1, "a"), (None, "b")]
    for content in (rows, rows[::-1], rows[1:], rows):
        wh.start_run()
        with wh.together():
            wh.refresh_table(spark.createDataFrame(content, "x int, y string").repartition(2), "silver", "t")
    history = sorted(map(tuple, W.load_history(wh).select("run_no", "same_as_previous").collect()))
    assert history == [(1, None), (2, True), (3, False), (4, False)]
    versions = spark.read.parquet(f"{wh.root}/silver/t").select("run").distinct().count()
    assert versions == 2


def test_one_append_switches_all_views(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    seen = lambda: [spark.sql(f"SELECT max(x) FROM silver.view_{t}").first()[0] for t in "ab"]
    for value in (1, 2):
        wh.start_run()
        entries = []
        for t in "ab":
            entry = W.AuditEntry("silver", f"view_{t}")
            entry.path, _ = wh.write_version(spark.createDataFrame([(value,)], "x int"), "silver", f"view_{t}")
            entries.append(entry)
        if value == 2:
            assert seen() == [1, 1]
        wh.record(entries)
        if value == 1:
            for entry in entries:
                wh.publish(entry.layer, entry.table_name, entry.path)
        # No view was touched for the second value.
        assert seen() == [value, value]


def test_reports_come_from_one_committed_star(spark, warehouse, monkeypatch):
    sales = {1: [line.replace("P2", "HE-1").replace("P1", "HE-1") for line in SALES[1]]}
    files = {"crm_cust_info": CUSTOMERS, "crm_sales_details": sales,
             "crm_prd_info": {1: ["7,AC-HE-HE-1,Helmet,4,S,2020-01-01 00:00:00,"]}}
    wh = warehouse()
    D.refresh_from_deliveries(wh, lines(spark, files), AS_OF)
    before = wh.current_paths("gold")
    computed = []
    customer_totals = reports.customer_totals
    monkeypatch.setattr(reports, "customer_totals", lambda fact: computed.append(fact) or customer_totals(fact))
    W.refresh_reports(wh, AS_OF)
    assert len(computed) == 1
    totals = {r["report_name"]: (r["rows"], r["total_sales"]) for r in W.report_totals(wh).collect()}
    assert totals == {"customer_behavior": (2, 47), "customer_report": (2, 47), "product_performance": (1, 47),
                      "product_report": (1, 47), "sales_trends": (1, 47), "yearly_product_performance": (1, 47)}
    assert wh.current_paths("gold") == before
    assert wh.read("reports", "sales_trends").filter(F.col("total_sales") == 47).count() == 1
