"""Monthly sales forecasts per product category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

# Yearly growth outside these bounds is taken for an accident of few sales.
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0


def _month(start: dt.date, offset: int) -> dt.date:
    year, month = divmod(start.year * 12 + start.month - 1 + offset, 12)
    return dt.date(year, month + 1, 1)


def _seasons(totals: dict[dt.date, int], cutoff: dt.date) -> dict[int, float]:
    """Each calendar month's sales relative to the mean of the year around it, over all years."""
    ratios: dict[int, list[float]] = {}
    for month, total in totals.items():
        year = [totals.get(_month(month, i), 0) for i in range(-6, 6)]
        if min(totals) <= _month(month, -6) and _month(month, 5) < cutoff and sum(year):
            ratios.setdefault(month.month, []).append(12 * total / sum(year))
    return {month: sum(found) / len(found) for month, found in ratios.items()}


def forecast_sales(monthly: DataFrame, cutoff: str | dt.date = "2024-07-01", horizon: int = 6) -> DataFrame:
    """``category``, ``month`` and ``forecast`` for ``horizon`` months from ``cutoff`` on.

    ``monthly`` has ``month``, ``category`` and ``sales_amount``; rows from the
    cutoff on are not looked at. Growth from year to year and the seasons are
    those of all categories together, since small ones are noisy. A category's
    forecast is the mean of two estimates: its sales in the same month of the
    last two years, carried forward by growth, and its level over the last
    twelve months, times growth and season. The driver sees one total per
    month; the categories are forecast side by side. NULL is one category.
    """
    cutoff = dt.date.fromisoformat(str(cutoff)[:10])
    checkpoint_dir(monthly.sparkSession)
    # Read twice below, so the months are computed once.
    past = monthly.filter(F.col("month") < F.lit(cutoff)).checkpoint()
    totals = {r["month"]: r["total"] for r in
              past.groupBy("month").agg(F.sum("sales_amount").alias("total")).collect()}
    year = lambda back: sum(totals.get(_month(cutoff, -i), 0) for i in range(12 * back - 11, 12 * back + 1))
    growth = min(max(year(1) / year(2), LEAST_GROWTH), MOST_GROWTH) if year(1) > 0 and year(2) > 0 else 1.0
    seasons = _seasons(totals, cutoff)

    def sales(first: dt.date, last: dt.date) -> Column:
        inside = F.col("month").between(F.lit(first), F.lit(last))
        return F.coalesce(F.sum(F.when(inside, F.col("sales_amount"))), F.lit(0)).cast("double")

    level = sales(_month(cutoff, -12), _month(cutoff, -1)) / 12
    forecasts = []
    for ahead in range(horizon):
        month, back = _month(cutoff, ahead), ahead // 12 + 1
        same = [sales(_month(month, -12 * i), _month(month, -12 * i)) * growth ** i for i in (back, back + 1)]
        season = level * (growth ** ((ahead + 6.5) / 12) * seasons.get(month.month, 1.0))
        forecast = F.greatest((same[0] + same[1]) / 4 + season / 2, F.lit(0.0))
        forecasts.append(F.struct(F.lit(month).alias("month"), forecast.alias("forecast")))
    return past.groupBy("category").agg(F.array(*forecasts).alias("months")).select("category", F.inline("months"))
