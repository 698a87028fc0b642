"""Companions and offers equal a plain count over all baskets; forecasts keep their promises."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from strata.operators import baskets
from strata.operators.forecast import forecast_sales

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint"


def made_up_sales():
    """One product on most orders, one order of every product, repeats, NULLs and other spellings."""
    draw = random.Random(3)
    rows = [(f"O{draw.randrange(150)}", draw.choice(["p0", "P0 ", f"P{draw.randrange(30)}"]), draw.randrange(20))
            for _ in range(500)]
    return rows + [("BIG", f"P{i}", 99) for i in range(60)] + [(None, "P1", 1), ("O1", None, 2), ("O2", "P9", None)] + rows[:9]


def companions(rows, k=5):
    held, pairs = defaultdict(set), Counter()
    for order, product, _ in rows:
        if order is not None and product is not None:
            held[order].add(product.rstrip(" ").upper())
    orders = Counter(p for products in held.values() for p in products)
    for products in held.values():
        pairs.update(permutations(products, 2))
    best = defaultdict(list)
    for (a, b), n in sorted(pairs.items(), key=lambda x: (-x[1], x[0][1])):
        if len(best[a]) < k:
            best[a].append((b, n))
    return [(a, b, i, n, n / orders[a], n / orders[a] / (orders[b] / len(held)))
            for a, found in best.items() for i, (b, n) in enumerate(found, 1)]


@pytest.mark.parametrize("part", [1000, 7])
def test_companions_equal_plain_count(spark, monkeypatch, part):
    monkeypatch.setattr(baskets.shared_baskets, "__defaults__", (part,))
    got = sorted(map(tuple, baskets.bought_together(spark.createDataFrame(made_up_sales(), SALES)).collect()))
    want = sorted(companions(made_up_sales()))
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4:] for r in got] == [pytest.approx(r[4:]) for r in want]


def test_offers_equal_plain_count(spark):
    rows, has, want = made_up_sales(), defaultdict(set), []
    for _, product, customer in rows:
        if product is not None and customer is not None:
            has[customer].add(product.rstrip(" ").upper())
    listed = companions(rows)
    for customer, products in has.items():
        found = defaultdict(lambda: [0, 0])
        for a, b, _, n, *_ in listed:
            if a in products and b not in products:
                found[b] = [found[b][0] + 1, found[b][1] + n]
        best = sorted(found.items(), key=lambda x: (-x[1][0], -x[1][1], x[0]))[:5]
        want += [(customer, b, i, *n) for i, (b, n) in enumerate(best, 1)]
    got = baskets.recommend_products(spark.createDataFrame(rows, SALES))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_offers_bring_customers_lines_together_once(spark, capsys):
    baskets.recommend_products(spark.createDataFrame(made_up_sales(), SALES)).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(customer_id") == 1


def made_up_months(years=5, growth=1.2):
    """Sales with seasons and growth, and some noise; one category is nameless."""
    draw = random.Random(5)
    return [(dt.date(2019 + y, m, 1), c, int(size * growth ** (y + m / 12) * (1.5 if m in (6, 7) else 1) * draw.uniform(.9, 1.1)))
            for c, size in (("Bikes", 9000), (None, 700)) for y in range(years + 1) for m in range(1, 13)]


def test_forecast_beats_last_year_and_ignores_the_future(spark):
    schema = "month date, category string, sales_amount bigint"
    months, cutoff = made_up_months(), dt.date(2024, 7, 1)
    got = {tuple(r) for r in forecast_sales(spark.createDataFrame(months, schema), cutoff).collect()}
    actual = {(c, m): n for m, c, n in months}
    assert len(got) == 12 and min(f for _, _, f in got) >= 0
    error = sum(abs(f - actual[c, m]) for c, m, f in got)
    assert error < 0.7 * sum(abs(actual[c, m.replace(year=2023)] - actual[c, m]) for c, m, _ in got)
    later = [(m, c, n * 50 if m >= cutoff else n) for m, c, n in months] + [(cutoff, "New", 1)]
    assert {tuple(r) for r in forecast_sales(spark.createDataFrame(later, schema), cutoff).collect()} == got


def test_forecast_from_little_history(spark):
    frame = spark.createDataFrame([(dt.date(2024, 6, 1), "Bikes", 120), (dt.date(2024, 5, 1), "Refunds", -9)],
                                  "month date, category string, sales_amount bigint")
    rows = forecast_sales(frame, horizon=14).collect()
    assert len(rows) == 28 and all(r["forecast"] >= 0 for r in rows)
    assert forecast_sales(frame.limit(0)).collect() == []
