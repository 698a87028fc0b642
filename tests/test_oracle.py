"""Every query with a reference SQL statement agrees with it on two sample folders."""

import pytest

from comparison import data_dir, duck_over, rows_of_spark
from strata.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def duck_over_layers(spark, folder, target):
    """The extract tables of ``folder`` with the silver and gold tables built from them."""
    con = duck_over(folder)
    star = jobs.star(spark, folder)
    tables = {f"silver_{name}": df for name, df in star.silver.items()} | {
        "dim_customers": star.dim_customers, "dim_products": star.dim_products,
        "fact_sales": star.fact_sales}
    for name, df in tables.items():
        df.write.parquet(f"{target}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}/{name}/*.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(spark, folder, tmp_path_factory):
    return duck_over_layers(spark, folder, tmp_path_factory.mktemp("layers"))


_STARS = {}


@pytest.fixture
def shared_star(monkeypatch):
    """Build the star schema once per folder for the plain comparisons below."""
    build = jobs.star

    def cached(spark, folder, as_of=jobs.DEFAULT_AS_OF):
        key = (folder, str(as_of))
        if key not in _STARS:
            _STARS[key] = build(spark, folder, as_of)
        return _STARS[key]

    monkeypatch.setattr(jobs, "star", cached)


def test_split_validity_window_equals_plain_window(spark, monkeypatch):
    from strata.operators import skew

    folder = data_dir("odd")
    plain = rows_of_spark(jobs.clean_products(spark, folder))
    # Treat every product key as hot, so each is ordered in several value ranges.
    monkeypatch.setattr(skew, "HOT_KEY_SHARE", 0.0001)
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 0)
    monkeypatch.setattr(skew, "SPLIT_RANGES", 8)
    assert rows_of_spark(jobs.clean_products(spark, folder)) == plain
