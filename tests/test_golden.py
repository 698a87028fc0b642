"""Hand-worked golden rows through cleansing, the star schema and the checks."""

import datetime as dt

import pytest
from strata.plans.star import build_star, cleanse
from strata.schemas import BRONZE

D = dt.date
TS = dt.datetime
AS_OF = "2025-01-01 00:00:00"

# Small made-up extracts covering the branches of every rule.
BRONZE_ROWS = {
    "crm_cust_info": [
        (1, "AW001", " Jon", "Yang ", "M", "M", D(2024, 1, 5)),
        (2, "AW002", "Old", "Name", "S", None, D(2024, 1, 1)),
        (2, "AW002", "Eva", "Ruiz", " s", "F", D(2024, 2, 1)),
        (2, "AW002", "Undated", "Name", "M", "M", None),
        (3, "AW003", "Kim", "Lee", None, None, D(2024, 3, 1)),
        (4, " AW004", "Sam", "Roe", "X", "U", D(2024, 4, 1)),
        (None, "PO25", None, None, None, None, None),
    ],
    "erp_cust_az12": [
        ("NASAW001", D(1971, 10, 6), "F"), ("AW002", D(2999, 1, 1), " "),
        ("nasAW003", D(1916, 2, 10), "female "), ("AW004", D(1980, 5, 5), "M"),
    ],
    "erp_loc_a101": [
        ("AW-001", "DE"), ("AW-002", "usa "), ("aw-003", " "), ("AW-004", " France"),
        ("AW-005", None),
    ],
    "crm_prd_info": [
        (10, "AC-HE-HL-U509", "Helmet", 12, "S ", TS(2011, 7, 1), TS(2007, 12, 28)),
        (11, "AC-HE-HL-U509", "Helmet", 14, "s", TS(2012, 7, 1, 9, 30), TS(2008, 12, 27)),
        (20, "BI-RB-BK-R93R", " Racer", None, "R", TS(2013, 1, 1), None),
        (21, "BI-RB-BK-R93R", "Racer", -5, "R", TS(2013, 1, 1, 8), None),
        (30, "CO-PE-PD-M282", "Pedal", 18, None, TS(2013, 7, 1), None),
    ],
    "erp_px_cat_g1v2": [
        ("AC_HE", "Accessories", "Helmets ", "Yes"), ("BI_RB", " Bikes", "Racers", "No"),
    ],
    "crm_sales_details": [
        ("SO1", "HL-U509", 1, 20130105, 20130112, 20130117, 50, 2, 25),
        ("SO2", "BK-R93R", 2, 0, 20130212, 20130217, None, 1, 900),
        ("SO3", "ZZ-0000", 3, 20130310, 20130305, 32154, 30, 3, None),
        ("SO4", "PD-M282", 99, 20130401, 20130408, 20600101, 0, 2, 40),
    ],
}


@pytest.fixture(scope="module")
def star(spark):
    bronze = {t: spark.createDataFrame(rows, BRONZE[t]) for t, rows in BRONZE_ROWS.items()}
    return bronze, build_star(cleanse(bronze, AS_OF))


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_silver_products(star):
    _, s = star
    got = _rows(s.silver["crm_prd_info"], ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost",
                                            "prd_line", "prd_start_dt", "prd_end_dt"])
    assert got == sorted([
        (10, "AC_HE", "HL-U509", "Helmet", 12, "Other Sales", D(2011, 7, 1), D(2012, 6, 30)),
        (11, "AC_HE", "HL-U509", "Helmet", 14, "Other Sales", D(2012, 7, 1), None),
        (20, "BI_RB", "BK-R93R", " Racer", 0, "Road", D(2013, 1, 1), D(2012, 12, 31)),
        (21, "BI_RB", "BK-R93R", "Racer", -5, "Road", D(2013, 1, 1), None),
        (30, "CO_PE", "PD-M282", "Pedal", 18, "n/a", D(2013, 7, 1), None),
    ], key=repr)


def test_silver_customers(star):
    _, s = star
    got = _rows(s.silver["crm_cust_info"], ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                                            "cst_marital_status", "cst_gndr", "cst_create_date"])
    assert got == [
        (1, "AW001", "Jon", "Yang", "Married", "Male", D(2024, 1, 5)),
        (2, "AW002", "Eva", "Ruiz", "Single", "Female", D(2024, 2, 1)),
        (3, "AW003", "Kim", "Lee", "n/a", "n/a", D(2024, 3, 1)),
        (4, " AW004", "Sam", "Roe", "n/a", "n/a", D(2024, 4, 1)),
    ]


def test_silver_erp_tables(star):
    _, s = star
    assert _rows(s.silver["erp_cust_az12"], ["cid", "bdate", "gen"]) == [
        ("AW001", D(1971, 10, 6), "Female"), ("AW002", None, "n/a"),
        ("AW003", D(1916, 2, 10), "Female"), ("AW004", D(1980, 5, 5), "Male")]
    assert _rows(s.silver["erp_loc_a101"], ["cid", "cntry"]) == [
        ("AW001", "Germany"), ("AW002", "United States"), ("AW004", "France"), ("AW005", "n/a"),
        ("aw003", "n/a")]
    assert _rows(s.silver["erp_px_cat_g1v2"], ["id", "cat", "subcat", "maintenance"]) == [
        ("AC_HE", "Accessories", "Helmets ", "Yes"), ("BI_RB", " Bikes", "Racers", "No")]


def test_dim_customers(star):
    _, s = star
    got = _rows(s.dim_customers, s.dim_customers.columns)
    assert got == [
        (1, 1, "AW001", "Jon", "Yang", "Germany", "Married", "Male", D(1971, 10, 6), D(2024, 1, 5)),
        (2, 2, "AW002", "Eva", "Ruiz", "United States", "Single", "Female", None, D(2024, 2, 1)),
        (3, 3, "AW003", "Kim", "Lee", "n/a", "n/a", "Female", D(1916, 2, 10), D(2024, 3, 1)),
        (4, 4, " AW004", "Sam", "Roe", None, "n/a", "n/a", None, D(2024, 4, 1)),
    ]


def test_dim_products(star):
    _, s = star
    got = _rows(s.dim_products, s.dim_products.columns)
    assert got == [
        (1, 11, "HL-U509", "Helmet", "AC_HE", "Accessories", "Helmets ", "Yes", 14, "Other Sales",
         D(2012, 7, 1)),
        (2, 21, "BK-R93R", "Racer", "BI_RB", " Bikes", "Racers", "No", -5, "Road", D(2013, 1, 1)),
        (3, 30, "PD-M282", "Pedal", "CO_PE", None, None, None, 18, "n/a", D(2013, 7, 1)),
    ]


def test_fact_sales(star):
    _, s = star
    got = _rows(s.fact_sales, s.fact_sales.columns)
    assert got == [
        ("SO1", 1, 1, D(2013, 1, 5), D(2013, 1, 12), D(2013, 1, 17), 50, 2, 25),
        ("SO2", 2, 2, None, D(2013, 2, 12), D(2013, 2, 17), 900, 1, 900),
        ("SO3", None, 3, D(2013, 3, 10), D(2013, 3, 5), None, 30, 3, 10),
        ("SO4", 3, None, D(2013, 4, 1), D(2013, 4, 8), D(2060, 1, 1), 80, 2, 0),
    ]
