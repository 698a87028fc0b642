"""Products bought in the same order, counted exactly, and offers made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.modeling import bounded_broadcast

# Products of one order that one task pairs with all products of that order.
BASKET_PART = 1000

# Sales lines whose offers one task works out, so that a task's memory stays level as sales grow.
OFFER_LINES = 500_000


def basket_products(sales: DataFrame) -> DataFrame:
    """``basket`` and ``product``: the distinct products of every order, each order in one partition."""
    return (sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
            .select(F.col("sls_ord_num").alias("basket"), match_key("sls_prd_key").alias("product"))
            .repartition("basket").distinct())


def shared_baskets(products: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """``a``, ``b`` (a < b) and ``shared_orders`` for all pairs of products with a common basket.

    Baskets are paired where they lie. Only one of more than ``part`` products is
    dealt to several tasks: each pairs a part of the products with those after
    them. Pairs are counted before they are shuffled, so a product in many
    baskets sends few rows.
    """
    size = F.size("held")
    baskets = (products.groupBy("basket").agg(F.sort_array(F.collect_list("product")).alias("held"))
               .filter(size > 1))
    small = baskets.filter(size <= part).select("held", F.lit(0).alias("start"))
    large = (baskets.filter(size > part)
             .select("basket", "held", F.explode(F.sequence(F.lit(0), size - 1, F.lit(part))).alias("start"))
             .repartition("basket", "start").select("held", "start"))
    firsts = small.unionByName(large).select(
        "held", "start", F.posexplode(F.slice("held", F.col("start") + 1, F.lit(part))).alias("i", "a"))
    later = F.slice("held", F.col("start") + F.col("i") + 2, size)
    return (firsts.select("a", F.explode(later).alias("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_orders")))


def top_companions(products: DataFrame, k: int = 5) -> DataFrame:
    """``product``, ``companion``, ``shared_orders`` and ``position`` (1 to ``k``) from the products of every basket.

    Companions with equally many shared orders are taken in the order of their
    text. Each task keeps ``k`` companions per product before the shuffle, so
    no task meets all companions of a common product.
    """
    both_ways = shared_baskets(products).select("shared_orders", F.inline(F.array(
        F.struct(F.col("a").alias("product"), F.col("b").alias("companion")),
        F.struct(F.col("b").alias("product"), F.col("a").alias("companion")))))
    position = F.row_number().over(
        Window.partitionBy("product").orderBy(F.desc("shared_orders"), "companion"))
    return both_ways.withColumn("position", position).filter(F.col("position") <= k)


def bought_together(sales: DataFrame, k: int = 5) -> DataFrame:
    """For each product its ``k`` most frequent companions, with confidence and lift."""
    products = basket_products(sales)
    baskets = products.select("basket").distinct().count()
    held = products.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    confidence = F.col("shared_orders") / F.col("orders")
    return (top_companions(products, k).join(held, "product")
            .join(held.select(F.col("product").alias("companion"), F.col("orders").alias("others")), "companion")
            .select("product", "companion", "position", "shared_orders", confidence.alias("confidence"),
                    (confidence / (F.col("others") / F.lit(baskets))).alias("lift")))


def recommend_products(sales: DataFrame, n: int = 5) -> DataFrame:
    """For each customer the ``n`` products to offer next.

    Candidates are the companions of what the customer has, without what the
    customer already has. Those with the most supporters, products of the
    customer that list them, come first, then those with the most shared orders.
    Each customer's lines are brought together once; candidates are listed,
    counted and ranked there, as they are several times as many as the lines.
    """
    sold = sales.filter(F.col("sls_prd_key").isNotNull()).select(
        F.col("sls_cust_id").alias("customer_id"), match_key("sls_prd_key").alias("product"))
    # There is at most one list per product, and products are cheaper to count than lists.
    lines, products = sold.groupBy("product").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    parts = max(sales.sparkSession.sparkContext.defaultParallelism, lines // OFFER_LINES)
    has = sold.filter(F.col("customer_id").isNotNull()).repartition(parts, "customer_id").distinct()
    candidate = F.struct(F.col("companion").alias("product"), "shared_orders", F.lit(False).alias("owned"))
    lists = bounded_broadcast(top_companions(basket_products(sales)).groupBy("product")
                              .agg(F.collect_list(candidate).alias("listed")), products)
    own = F.struct("product", F.lit(0).cast("long").alias("shared_orders"), F.lit(True).alias("owned"))
    offers = (has.join(lists, "product").select("customer_id", F.inline(F.concat(F.array(own), "listed")))
              .groupBy("customer_id", "product")
              .agg(F.count(F.lit(1)).alias("supporters"), F.sum("shared_orders").alias("shared_orders"),
                   F.max("owned").alias("owned"))
              .filter(~F.col("owned")))
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy(
        F.desc("supporters"), F.desc("shared_orders"), "product"))
    return (offers.withColumn("position", position).filter(F.col("position") <= n)
            .select("customer_id", "product", "position", "supporters", "shared_orders"))
