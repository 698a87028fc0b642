"""Truth tables for the column rules, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import (
    completed_years, decode_labels, match_key, normalize_country, parse_int_date,
    repair_amount, repair_price, strip_prefix)
from strata.schemas import COUNTRY_ALIASES, ERP_GENDER_LABELS

# (sales, quantity, price) -> (sales, price, price with the price-trigger variant)
REPAIRS = [
    ((50, 2, 25), (50, 25, 25)),
    ((None, 2, 25), (50, 25, 25)),
    ((40, 2, 25), (50, 25, 25)),
    ((0, 2, 25), (50, 0, 25)),
    ((-51, 2, 25), (50, -25, 25)),
    ((50, 2, -25), (50, -25, 25)),
    ((51, 2, None), (51, 25, 25)),
    ((50, 0, None), (50, None, None)),
    ((None, 2, None), (None, None, None)),
    ((50, 2, 0), (0, 0, 25)),
    ((50, None, 25), (50, 25, 25)),
    ((50, 0, 25), (0, 25, 25)),
    ((-50, 2, None), (None, -25, -25)),
]


def test_amount_and_price_repair(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "s int, q int, p int")
    out = df.select(repair_amount("s", "q", "p").alias("s2"),
                    repair_price("s", "q", "p").alias("p2"),
                    repair_price("s", "q", "p", trigger="price").alias("p3")).collect()
    assert [tuple(r) for r in out] == [e for _, e in REPAIRS]


def test_integer_dates(spark):
    cases = [(20101229, dt.date(2010, 12, 29)), (20600101, dt.date(2060, 1, 1)), (0, None),
             (None, None), (2010122, None), (201012290, None), (20110229, None),
             (-1234567, None), (20230230, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d int")
    got = [r[0] for r in df.select(parse_int_date("d")).collect()]
    assert got == [e for _, e in cases]


def test_text_rules(spark):
    rows = [(" aw001 ", "nasAW1", " female ", "usa "), ("AW001", "NASNASx", "M", " France"),
            (None, " NASy", "x", None), ("a\t", "na", "", "")]
    df = spark.createDataFrame(rows, "k string, cid string, gen string, cntry string")
    out = df.select(match_key("k"), strip_prefix("cid", "NAS"),
                    decode_labels("gen", ERP_GENDER_LABELS),
                    normalize_country("cntry", COUNTRY_ALIASES)).collect()
    assert [tuple(r) for r in out] == [
        (" AW001", "AW1", "Female", "United States"),
        ("AW001", "NASx", "Male", "France"),
        (None, " NASy", "n/a", "n/a"),
        ("A\t", "na", "n/a", "n/a"),
    ]


def test_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2005, 1, 1),), (dt.date(2005, 1, 2),), (None,)],
                               "b date")
    got = [r[0] for r in df.select(completed_years("b", F.lit(dt.date(2025, 1, 1)))).collect()]
    assert got == [20, 19, None]
