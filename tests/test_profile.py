"""Column profiles against a plain count of every value."""

from collections import Counter
from datetime import date, datetime

from strata.plans import warehouse as W
from strata.sources.warehouse import Warehouse


def test_every_column_is_counted(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh", in_catalog=False)
    rows = [(1, "a", None), (2, "A", None), (2, "a ", None), (None, "", None), (2, "a", None), (2, "a", None)]
    wh.refresh_table(spark.createDataFrame(rows, "n int, t string, nothing date"), "bronze", "full")
    wh.refresh_table(spark.createDataFrame([], "n int"), "gold", "empty")
    for _ in range(2):  # a second profile doesn't count the first one
        got = {tuple(r[:3]): tuple(r[3:]) for r in W.profile_columns(wh).collect()}
        assert got.pop(("gold", "empty", "n")) == (0, 0, 0, 0)
        for i, name in enumerate(["n", "t", "nothing"]):
            values = Counter(r[i] for r in rows)
            nulls = values.pop(None, 0)
            assert got.pop(("bronze", "full", name)) == (6, nulls, len(values), max(values.values(), default=0))
        assert not got


def test_only_texts_are_counted_as_text(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, f"{tmp_path}/wh", in_catalog=False)
    schema = "n int, big bigint, t string, day date, at timestamp_ntz"
    rows = [(1, 1, "1", date(2024, 1, 1), datetime(2024, 3, 31, 2, 30)),
            (1, 2**40, "1", date(2024, 1, 2), datetime(2024, 3, 31, 3, 30)), (None, None, "01", None, None)]
    wh.refresh_table(spark.createDataFrame(rows, schema), "bronze", "typed")
    plans, refresh = [], wh.refresh_table
    monkeypatch.setattr(wh, "refresh_table", lambda df, *to: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or refresh(df, *to))
    got = {r["column_name"]: tuple(r[3:]) for r in W.profile_columns(wh).collect()}
    assert got == {"n": (3, 1, 1, 2), "big": (3, 1, 2, 1), "t": (3, 0, 2, 2), "day": (3, 1, 2, 1), "at": (3, 1, 2, 1)}
    assert "as string" not in plans[0]
