"""How likely each customer is to order again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Days that one step of recency covers, and the step from which on customers count as long gone.
RECENCY_DAYS, LONG_GONE = 91, 8
# Customers that a group's wider group counts for when their rates are blended.
PRIOR_CUSTOMERS = 20


def _habits(days: Column, last: Column, today: Column) -> list[Column]:
    """A customer's group: order days on a scale of thirds of a doubling, and steps since the last one."""
    return [F.floor(3 * F.log2(days)).cast("int").alias("frequency"),
            F.least(F.floor(F.datediff(today, last) / RECENCY_DAYS), F.lit(LONG_GONE)).cast("int").alias("recency")]


def repurchase_scores(sales: DataFrame, cutoff: str | dt.date = "2024-07-01", months: int = 6) -> DataFrame:
    """``customer_id`` and ``probability`` of an order within ``months`` from ``cutoff`` on.

    ``sales`` holds cleansed sales lines; those from the cutoff on are not looked
    at, nor are lines without a customer or an order date. Customers are grouped
    by the number of days they ordered on and the time since the last one. A
    group's rate is that of the same group one period earlier, whose outcome is
    known by the cutoff; small groups lean on all customers of their frequency,
    and those on everybody. Without any earlier customer the rate is one half.
    """
    today = F.lit(dt.date.fromisoformat(str(cutoff)[:10]))
    earlier = F.add_months(today, -months)
    day = F.col("sls_order_dt")
    days = sales.filter(F.col("sls_cust_id").isNotNull() & (day < today)).select(
        F.col("sls_cust_id").alias("customer_id"), day.alias("day")).distinct()
    before = F.when(F.col("day") < earlier, F.col("day"))
    customers = days.groupBy("customer_id").agg(
        F.count("day").alias("days"), F.max("day").alias("last"),
        F.count(before).alias("days_before"), F.max(before).alias("last_before"),
        F.max((F.col("day") >= earlier).cast("int")).alias("returned"))

    groups = (customers.filter(F.col("days_before") > 0)
              .select(*_habits(F.col("days_before"), F.col("last_before"), earlier), "returned")
              .groupBy("frequency", "recency").agg(F.sum("returned").alias("hits"), F.count("returned").alias("n")))
    # A few hundred groups at most, however many customers there are.
    every = groups.agg(F.coalesce((F.sum("hits") + 0.5) / (F.sum("n") + 1), F.lit(0.5)).alias("overall"))
    alike = Window.partitionBy("frequency")
    blend = lambda hits, n, prior: (hits + PRIOR_CUSTOMERS * prior) / (n + PRIOR_CUSTOMERS)
    overall = every.first()["overall"]
    rates = groups.withColumn("usual", blend(F.sum("hits").over(alike), F.sum("n").over(alike), F.lit(overall)))
    rates = rates.select("frequency", "recency", "usual", blend(F.col("hits"), F.col("n"), F.col("usual")).alias("rate"))
    usual = rates.select("frequency", "usual").distinct()

    scored = customers.select("customer_id", *_habits(F.col("days"), F.col("last"), today))
    return (scored.join(F.broadcast(rates.drop("usual")), ["frequency", "recency"], "left")
            .join(F.broadcast(usual), "frequency", "left")
            .select("customer_id", F.coalesce("rate", "usual", F.lit(overall)).alias("probability")))
