"""Gold-layer modelling: surrogate keys, lookups, the two dimensions and the sales fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.cleanse import current_versions, project_columns
from strata.operators.skew import hot_keys, salted_left_join
from strata.schemas import GOLD, UNKNOWN
from strata.session import checkpoint_dir

# A lookup side is broadcast only when its row count, known exactly, is at
# most this; beyond it the join shuffles both sides on the key, and AQE splits
# skewed partitions of the probing side.
BROADCAST_ROW_LIMIT = 2_000_000

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


@dataclass(frozen=True)
class Keyed:
    """A numbered relation and its exact row count."""

    df: DataFrame
    rows: int


def number_rows(df: DataFrame, order_cols: list[str], key: str) -> Keyed:
    """Number rows 1..N without gaps in the order of ``order_cols`` (ascending, NULLs first).

    Distributed like ``zipWithIndex``: a range-partitioned global sort, then
    each row's partition and position are recorded and fixed with a reliable
    checkpoint, so every later read sees the same numbering. Per-partition
    counts (one small row per partition) give each partition its offset,
    applied as a literal array. No step moves the relation to one task.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    staged = ordered.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    counts = {r["_part"]: r["n"] for r in
              staged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for part in range(max(counts, default=0) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                          F.col("_part") + 1)
    numbered = staged.select((offset + position + 1).alias(key),
                             *[F.col(c) for c in df.columns])
    return Keyed(numbered, running)


def assign_surrogate_keys(df: DataFrame, order_cols: list[str], key: str) -> DataFrame:
    return number_rows(df, order_cols, key).df


def bounded_broadcast(df: DataFrame, rows: int | None = None,
                      limit: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its exact row count is within ``limit``."""
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= limit else df


def lookup(df: DataFrame, other: DataFrame, left_key, right_key, cols: list[str],
           other_rows: int | None = None, limit: int | None = None) -> DataFrame:
    """Left-join ``cols`` of ``other`` where the keys are equal.

    Text keys should be passed through :func:`match_key`. NULL keys never
    match, and several matching rows multiply the left row. With
    ``other_rows`` known, the side is broadcast when within ``limit``; a
    larger side is shuffle-joined with hot probe keys salted. With
    ``other_rows`` unknown, AQE chooses from the measured size at run time.
    """
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    right = (other.select(right_key.alias("_lookup_key"), *cols)
             .filter(F.col("_lookup_key").isNotNull()))
    left = df.withColumn("_lookup_key", left_key)
    if other_rows is not None and other_rows <= limit:
        return left.join(F.broadcast(right), "_lookup_key", "left").drop("_lookup_key")
    if other_rows is not None:
        hot = hot_keys(left, "_lookup_key")
        return salted_left_join(left, right, "_lookup_key", hot).drop("_lookup_key")
    return left.join(right, "_lookup_key", "left").drop("_lookup_key")


def enrich_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    return lookup(customers, demographics, match_key("cst_key"), match_key("cid"),
                  [F.col("bdate"), F.col("gen")])


def enrich_location(customers: DataFrame, locations: DataFrame) -> DataFrame:
    return lookup(customers, locations, match_key("cst_key"), match_key("cid"),
                  [F.col("cntry")])


def enrich_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category, subcategory and maintenance flag.

    The subcategory list does not grow with the data; the planner sees its
    size from file statistics and broadcasts it while it stays small.
    """
    return lookup(products, categories, match_key("cat_id"), match_key("id"),
                  [F.col("cat"), F.col("subcat"), F.col("maintenance")])


def prefer_source(primary: str, fallback: str, unknown: str = UNKNOWN):
    """The primary value unless it is ``unknown``; then the fallback; then ``unknown``."""
    return (F.when(F.col(primary) != F.lit(unknown), F.col(primary))
            .otherwise(F.coalesce(F.col(fallback), F.lit(unknown))))


def _customer_rows(customers: DataFrame, demographics: DataFrame,
                   locations: DataFrame) -> DataFrame:
    joined = enrich_location(enrich_demographics(customers, demographics), locations)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers_keyed(customers: DataFrame, demographics: DataFrame,
                        locations: DataFrame) -> Keyed:
    rows = _customer_rows(customers, demographics, locations)
    return number_rows(rows, rows.columns, "customer_key")


def dim_customers(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Customer dimension: cleansed CRM customers with ERP birthdate, gender and country.

    Keys are numbered 1..N by customer id, then the other columns. Repeated
    ERP keys multiply customers, as every matching combination is kept.
    """
    return dim_customers_keyed(customers, demographics, locations).df


def _product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    joined = enrich_category(current_versions(products, "prd_end_dt"), categories)
    return project_columns(joined, {
        "product_id": "prd_id", "product_number": "prd_key", "product_name": "prd_nm",
        "category_id": "cat_id", "category": "cat", "subcategory": "subcat",
        "maintenance_required": "maintenance", "cost": "prd_cost",
        "product_line": "prd_line", "start_date": "prd_start_dt"})


def dim_products_keyed(products: DataFrame, categories: DataFrame) -> Keyed:
    rows = _product_rows(products, categories)
    return number_rows(rows, rows.columns, "product_key")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current product versions with ERP category data.

    Current means an open validity (no derived end), whatever the start.
    Keys are numbered 1..N by product id, product number, then the rest.
    """
    return dim_products_keyed(products, categories).df


def resolve_dimension_keys(sales: DataFrame, products: DataFrame, customers: DataFrame,
                           products_rows: int | None = None,
                           customers_rows: int | None = None) -> DataFrame:
    """Add ``product_key`` (by product number) and ``customer_key`` (by customer id).

    Unmatched lines stay, with NULL keys.
    """
    with_product = lookup(sales, products, match_key("sls_prd_key"), match_key("product_number"),
                          [F.col("product_key")], products_rows)
    return lookup(with_product, customers, F.col("sls_cust_id"), F.col("customer_id"),
                  [F.col("customer_key")], customers_rows)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               products_rows: int | None = None, customers_rows: int | None = None) -> DataFrame:
    """Sales fact: every cleansed sales line with its product and customer keys.

    Every line takes the current product version whatever its date. A line
    matching k products and m customers gives k × m rows; an unmatched side
    gives one row with a NULL key.
    """
    keyed = resolve_dimension_keys(sales, products, customers, products_rows, customers_rows)
    out = keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))
    return out.select([F.col(f.name).cast(f.dataType) for f in GOLD["fact_sales"].fields])
