"""Sales analytics over the star schema.

Plans follow one pattern for scale: aggregate the fact by the dimension key
first (partial aggregation before the shuffle absorbs hot products and
customers), then join the much smaller aggregate to the dimension and
re-aggregate. Ranking and running totals run only over aggregated rows
whose number is bounded by periods, categories or ``k``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import as_of_date, calendar_months_between, completed_years, match_key
from strata.operators.modeling import bounded_broadcast
from strata.operators.skew import rank_within_key
from strata.session import checkpoint_dir


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")


def _count_distinct_non_null(c: str) -> Column:
    return F.count_distinct(F.col(c))


def _attach(df: DataFrame, dim: DataFrame, key: str, cols: list[str],
            dim_rows: int | None = None, how: str = "left") -> DataFrame:
    """Join dimension attributes by surrogate key; the dimension side is broadcast
    only when its exact size is known and within the limit."""
    side = dim.select(key, *cols)
    if dim_rows is not None:
        side = bounded_broadcast(side, dim_rows)
    return df.join(side, key, how)


def _group_label(c: str) -> list[Column]:
    """Group text by its match key, showing one member's spelling.

    Callers first reduce to one row per exact spelling with hash
    aggregation, so picking the spelling only sorts those few rows.
    """
    return [match_key(c).alias(f"_{c}_key")]


def monthly_sales_by_category(fact: DataFrame, products: DataFrame,
                              products_rows: int | None = None) -> DataFrame:
    """Monthly sales amount and order lines per product category.

    Undated lines are left out; lines without a product fall in the NULL
    category. Categories equal up to case and trailing spaces form one group.
    """
    per_product = (fact.filter(F.col("order_date").isNotNull())
                   .groupBy(F.trunc("order_date", "month").alias("month"), "product_key")
                   .agg(_sum0("sales_amount").alias("sales_amount"),
                        F.count(F.lit(1)).alias("order_lines")))
    with_cat = _attach(per_product, products, "product_key", ["category"], products_rows)
    per_spelling = (with_cat.groupBy("month", "category")
                    .agg(F.sum("sales_amount").alias("sales_amount"),
                         F.sum("order_lines").alias("order_lines")))
    return (per_spelling.groupBy("month", *_group_label("category"))
            .agg(F.min("category").alias("category"),
                 F.sum("sales_amount").cast("long").alias("sales_amount"),
                 F.sum("order_lines").cast("long").alias("order_lines"))
            .select("month", "category", "sales_amount", "order_lines"))


def customer_totals(fact: DataFrame) -> DataFrame:
    """Per-customer aggregates over fact rows with a customer key."""
    return (fact.filter(F.col("customer_key").isNotNull())
            .groupBy("customer_key")
            .agg(_count_distinct_non_null("order_number").alias("orders"),
                 _count_distinct_non_null("product_key").alias("products"),
                 _sum0("sales_amount").alias("total_sales"),
                 _sum0("quantity").alias("total_quantity"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def customer_behavior(fact: DataFrame, customers: DataFrame, as_of,
                      customers_rows: int | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Per customer: orders, distinct products, spend, quantity, first and last
    order, and days since the last order at the run date.

    ``totals`` are the :func:`customer_totals` of ``fact``, if already computed."""
    totals = customer_totals(fact) if totals is None else totals
    out = _attach(totals, customers, "customer_key", ["customer_id"], customers_rows)
    return out.select(
        "customer_key", "customer_id", "orders", "products", "total_sales", "total_quantity",
        "first_order_date", "last_order_date",
        F.datediff(as_of_date(as_of), F.col("last_order_date")).alias("days_since_last_order"))


def product_performance(fact: DataFrame, products: DataFrame,
                        products_rows: int | None = None) -> DataFrame:
    """Per product: units, sales, orders, margin at current cost and sales rank
    within its category (ties share a rank, the next rank skips)."""
    totals = (fact.filter(F.col("product_key").isNotNull())
              .groupBy("product_key")
              .agg(_sum0("quantity").alias("units"),
                   _sum0("sales_amount").alias("total_sales"),
                   _count_distinct_non_null("order_number").alias("orders")))
    out = _attach(totals, products, "product_key", ["product_number", "category", "cost"],
                  products_rows)
    # Ranking reads the totals several times, so they are computed once.
    ranked = rank_within_key(out.checkpoint(), match_key("category"), "total_sales",
                             "category_rank")
    return ranked.select(
        "product_key", "product_number", "category", "units", "total_sales", "orders",
        (F.col("total_sales") - F.col("units") * F.col("cost").cast("long")).alias("margin"),
        "category_rank")


def sales_trends(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Sales per month or year: orders, customers, running total and change from
    the previous period present in the output. Undated lines are left out."""
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    periods = (fact.filter(F.col("order_date").isNotNull())
               .groupBy(F.trunc("order_date", grain).alias("period_start"))
               .agg(_sum0("sales_amount").alias("total_sales"),
                    _count_distinct_non_null("order_number").alias("orders"),
                    _count_distinct_non_null("customer_key").alias("customers")))
    # One row per period, so the ordered window below covers a bounded set.
    ordered = Window.orderBy("period_start")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.select(
        "period_start", "total_sales", "orders", "customers",
        F.sum("total_sales").over(running).cast("long").alias("running_total"),
        (F.col("total_sales") - F.lag("total_sales").over(ordered)).alias("change_from_previous"))


def sales_measures_summary(fact: DataFrame, products_rows: int,
                           customers_rows: int) -> DataFrame:
    """One-row business overview. Dimension row counts come from the numbering step."""
    return fact.agg(
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("total_quantity"),
        F.avg("price").alias("avg_price"),
        F.count(F.lit(1)).alias("order_lines"),
        _count_distinct_non_null("order_number").alias("orders"),
        F.lit(products_rows).cast("long").alias("products"),
        F.lit(customers_rows).cast("long").alias("customers"),
        _count_distinct_non_null("customer_key").alias("customers_with_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def sales_by_country(fact: DataFrame, customers: DataFrame,
                     customers_rows: int | None = None) -> DataFrame:
    """Sales, orders and buying customers per customer country (case-insensitive groups)."""
    per_order = (fact.filter(F.col("customer_key").isNotNull())
                 .groupBy("customer_key", "order_number")
                 .agg(_sum0("sales_amount").alias("sales"), _sum0("quantity").alias("qty")))
    with_country = _attach(per_order, customers, "customer_key", ["country"], customers_rows,
                           how="inner")
    return (with_country.groupBy(*_group_label("country"))
            .agg(F.min("country").alias("country"),
                 F.count_distinct("customer_key").alias("customers"),
                 _count_distinct_non_null("order_number").alias("orders"),
                 F.sum("sales").cast("long").alias("total_sales"),
                 F.sum("qty").cast("long").alias("total_quantity"))
            .select("country", "customers", "orders", "total_sales", "total_quantity"))


def customer_demographic_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, buyers and sales for every (gender, marital status) pair."""
    per_customer = (fact.filter(F.col("customer_key").isNotNull())
                    .groupBy("customer_key").agg(_sum0("sales_amount").alias("sales")))
    joined = customers.select("customer_key", "gender", "marital_status").join(
        per_customer, "customer_key", "left")
    return (joined.groupBy("gender", "marital_status")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count("sales").alias("buyers"),
                 F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("total_sales")))


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "sales_rank") -> DataFrame:
    """Rows whose rank by ``value`` (highest first, ties share a rank, next rank skips)
    is at most ``k``.

    A bounded top-k pass finds the k largest values (at most k rows reach the
    driver); every row at or above the k-th value is kept, so ties at the
    boundary are never cut. A row's rank is one plus the number of larger
    values, all of which are among those k.
    """
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    # Read twice below, so the totals are computed once.
    df = df.checkpoint()
    top = [r[0] for r in df.select(value).filter(F.col(value).isNotNull())
           .orderBy(F.desc(value)).limit(k).collect()]
    if not top:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    threshold = min(top)
    ranks = {v: 1 + sum(1 for t in top if t > v) for v in set(top)}
    rank_map = F.create_map(*[x for v, r in ranks.items() for x in (F.lit(v), F.lit(r))])
    kept = df.filter(F.col(value) >= F.lit(threshold))
    return kept.withColumn(rank_col, F.element_at(rank_map, F.col(value)).cast("int"))


def top_products_by_revenue(fact: DataFrame, products: DataFrame, k: int = 10,
                            products_rows: int | None = None) -> DataFrame:
    """The k best-selling products by sales amount, ties kept."""
    totals = (fact.filter(F.col("product_key").isNotNull())
              .groupBy("product_key").agg(_sum0("sales_amount").alias("total_sales")))
    ranked = top_k_with_ties(totals, "total_sales", k)
    out = _attach(ranked, products, "product_key",
                  ["product_number", "product_name", "category"], products_rows)
    return out.select("product_key", "product_number", "product_name", "category",
                      "total_sales", "sales_rank")


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, k: int = 10,
                             customers_rows: int | None = None) -> DataFrame:
    """The k customers with the highest total sales, ties kept."""
    totals = (fact.filter(F.col("customer_key").isNotNull())
              .groupBy("customer_key")
              .agg(_sum0("sales_amount").alias("total_sales"),
                   _count_distinct_non_null("order_number").alias("orders")))
    ranked = top_k_with_ties(totals, "total_sales", k)
    out = _attach(ranked, customers, "customer_key",
                  ["customer_id", "first_name", "last_name", "country"], customers_rows)
    return out.select("customer_key", "customer_id", "first_name", "last_name", "country",
                      "total_sales", "orders", "sales_rank")


def category_share_of_sales(fact: DataFrame, products: DataFrame,
                            products_rows: int | None = None) -> DataFrame:
    """Each category's sales and percentage share of all sales by matched products."""
    per_product = (fact.filter(F.col("product_key").isNotNull())
                   .groupBy("product_key").agg(_sum0("sales_amount").alias("sales")))
    with_cat = _attach(per_product, products, "product_key", ["category"], products_rows,
                       how="inner")
    per_spelling = with_cat.groupBy("category").agg(F.sum("sales").alias("sales"))
    per_cat = (per_spelling.groupBy(*_group_label("category"))
               .agg(F.min("category").alias("category"),
                    F.sum("sales").cast("long").alias("total_sales")))
    # One row per category group, so the global total is over a bounded set.
    grand = F.sum("total_sales").over(Window.partitionBy(F.lit(0)))
    return per_cat.select(
        "category", "total_sales",
        F.when(grand != 0, F.col("total_sales") * F.lit(100.0) / grand).alias("share_pct"))


def sales_by_product_line(fact: DataFrame, products: DataFrame,
                          products_rows: int | None = None) -> DataFrame:
    """Products sold, quantity and sales per product line."""
    per_product = (fact.filter(F.col("product_key").isNotNull())
                   .groupBy("product_key")
                   .agg(_sum0("quantity").alias("qty"), _sum0("sales_amount").alias("sales")))
    with_line = _attach(per_product, products, "product_key", ["product_line"], products_rows,
                        how="inner")
    return (with_line.groupBy("product_line")
            .agg(F.count_distinct("product_key").alias("products"),
                 F.sum("qty").cast("long").alias("total_quantity"),
                 F.sum("sales").cast("long").alias("total_sales")))


AGE_GROUPS = ("under 20", "20-29", "30-39", "40-49", "50+", "unknown")


def age_group(age: Column) -> Column:
    return (F.when(age.isNull(), F.lit("unknown"))
            .when(age < 20, F.lit("under 20"))
            .when(age < 30, F.lit("20-29"))
            .when(age < 40, F.lit("30-39"))
            .when(age < 50, F.lit("40-49"))
            .otherwise(F.lit("50+")))


def customer_age_groups(fact: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Customers and their sales per age group at the run date."""
    per_customer = (fact.filter(F.col("customer_key").isNotNull())
                    .groupBy("customer_key").agg(_sum0("sales_amount").alias("sales")))
    grouped = customers.select(
        "customer_key",
        age_group(completed_years("birthdate", as_of_date(as_of))).alias("age_group"))
    return (grouped.join(per_customer, "customer_key", "left")
            .groupBy("age_group")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("total_sales")))


def spend_segment(total_sales: Column, lifespan_months: Column) -> Column:
    """VIP: a year or more of purchases and over 5000 spent; Regular: a year or more; else New."""
    return (F.when((lifespan_months >= 12) & (total_sales > 5000), F.lit("VIP"))
            .when(lifespan_months >= 12, F.lit("Regular"))
            .otherwise(F.lit("New")))


def customer_spend_segments(fact: DataFrame) -> DataFrame:
    """Customers and sales per spending segment."""
    totals = (fact.filter(F.col("customer_key").isNotNull())
              .groupBy("customer_key")
              .agg(_sum0("sales_amount").alias("total_sales"),
                   F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    seg = totals.select(
        "total_sales",
        spend_segment(F.col("total_sales"),
                      calendar_months_between("first", "last")).alias("segment"))
    return (seg.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_sales").cast("long").alias("total_sales")))


def customer_report(fact: DataFrame, customers: DataFrame, as_of,
                    customers_rows: int | None = None, totals: DataFrame | None = None) -> DataFrame:
    """One consolidated row per buying customer: profile, age, segment, recency and averages.

    ``totals`` are the :func:`customer_totals` of ``fact``, if already computed."""
    totals = customer_totals(fact) if totals is None else totals
    out = _attach(totals, customers, "customer_key",
                  ["customer_number", "first_name", "last_name", "birthdate"], customers_rows)
    lifespan = calendar_months_between("first_order_date", "last_order_date")
    run_date = as_of_date(as_of)
    return out.select(
        "customer_key", "customer_number",
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                 F.coalesce("last_name", F.lit(""))).alias("customer_name"),
        completed_years("birthdate", run_date).alias("age"),
        spend_segment(F.col("total_sales"), lifespan).alias("segment"),
        "orders", "total_sales", "total_quantity", "products", "last_order_date",
        lifespan.alias("lifespan_months"),
        calendar_months_between(F.col("last_order_date"), run_date).alias("recency_months"),
        F.when(F.col("orders") == 0, F.lit(0.0))
        .otherwise(F.col("total_sales") / F.col("orders")).alias("avg_order_value"),
        F.when(lifespan.isNull() | (lifespan == 0), F.col("total_sales").cast("double"))
        .otherwise(F.col("total_sales") / lifespan).alias("avg_monthly_spend"))


def performance_tier(total_sales: Column) -> Column:
    return (F.when(total_sales > 50000, F.lit("High-Performer"))
            .when(total_sales >= 10000, F.lit("Mid-Range"))
            .otherwise(F.lit("Low-Performer")))


def product_report(fact: DataFrame, products: DataFrame, as_of,
                   products_rows: int | None = None) -> DataFrame:
    """One consolidated row per sold product: category, recency, customers,
    revenue averages and a performance tier."""
    unit_price = F.when((F.col("quantity") > 0) & F.col("sales_amount").isNotNull(),
                        F.col("sales_amount") / F.col("quantity"))
    totals = (fact.filter(F.col("product_key").isNotNull())
              .groupBy("product_key")
              .agg(F.min("order_date").alias("first_sale_date"),
                   F.max("order_date").alias("last_sale_date"),
                   _count_distinct_non_null("order_number").alias("orders"),
                   _count_distinct_non_null("customer_key").alias("customers"),
                   _sum0("sales_amount").alias("total_sales"),
                   _sum0("quantity").alias("total_quantity"),
                   F.avg(unit_price).alias("avg_selling_price")))
    out = _attach(totals, products, "product_key",
                  ["product_name", "category", "subcategory", "cost"], products_rows)
    lifespan = calendar_months_between("first_sale_date", "last_sale_date")
    return out.select(
        "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
        calendar_months_between(F.col("last_sale_date"), as_of_date(as_of)).alias("recency_months"),
        lifespan.alias("lifespan_months"),
        "orders", "customers", "total_sales", "total_quantity", "avg_selling_price",
        F.when(F.col("orders") == 0, F.lit(0.0))
        .otherwise(F.col("total_sales") / F.col("orders")).alias("avg_order_revenue"),
        F.when(lifespan.isNull() | (lifespan == 0), F.col("total_sales").cast("double"))
        .otherwise(F.col("total_sales") / lifespan).alias("avg_monthly_revenue"),
        performance_tier(F.col("total_sales")).alias("performance"))


def yearly_product_performance(fact: DataFrame, products: DataFrame,
                               products_rows: int | None = None) -> DataFrame:
    """Each product's yearly sales against its own average year and its previous year."""
    yearly = (fact.filter(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
              .groupBy("product_key", F.year("order_date").alias("year"))
              .agg(_sum0("sales_amount").alias("total_sales")))
    named = _attach(yearly, products, "product_key", ["product_name"], products_rows,
                    how="inner")
    # A product has one row per year, so each window partition is small.
    per_product = Window.partitionBy("product_key")
    by_year = per_product.orderBy("year")
    prev_year = F.lag("year").over(by_year)
    prev_sales = F.when(prev_year == F.col("year") - 1, F.lag("total_sales").over(by_year))
    avg_sales = F.avg("total_sales").over(per_product)
    return named.select(
        "product_key", "product_name", "year", "total_sales",
        avg_sales.alias("avg_sales"),
        (F.col("total_sales") - avg_sales).alias("diff_from_avg"),
        prev_sales.cast("long").alias("previous_year_sales"),
        (F.col("total_sales") - prev_sales).cast("long").alias("change_from_previous_year"))


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Active customers per first-purchase month and months since it."""
    active = (fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", F.trunc("order_date", "month").alias("month"))
              .distinct())
    # At most one row per customer and calendar month, so a customer's window is small.
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    with_cohort = active.select("customer_key", "month", cohort.alias("cohort_month"))
    return (with_cohort
            .groupBy("cohort_month",
                     calendar_months_between("cohort_month", "month").alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("customers")))


def order_fulfilment_lead_times(fact: DataFrame) -> DataFrame:
    """Monthly shipping lead times for dated lines."""
    days = F.datediff("shipping_date", "order_date")
    return (fact.filter(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_lines"),
                 F.count("shipping_date").alias("shipped_lines"),
                 F.avg(days).alias("avg_days_to_ship"),
                 F.max(days).alias("max_days_to_ship"),
                 F.count(F.when(F.col("shipping_date") < F.col("order_date"), 1))
                 .alias("lines_shipped_before_order"),
                 F.count(F.when(F.col("shipping_date") > F.col("due_date"), 1))
                 .alias("lines_shipped_after_due")))


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order number (NULL is one order)."""
    return (fact.groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("order_lines"),
                 _count_distinct_non_null("product_key").alias("products"),
                 F.min("customer_key").alias("customer_key"),
                 F.min("order_date").alias("order_date"),
                 _sum0("sales_amount").alias("total_sales"),
                 _sum0("quantity").alias("total_quantity")))


def cost_band(cost: Column) -> Column:
    return (F.when(cost.isNull(), F.lit("unknown"))
            .when(cost < 100, F.lit("below 100"))
            .when(cost < 500, F.lit("100-499"))
            .when(cost < 1000, F.lit("500-999"))
            .otherwise(F.lit("1000+")))


def product_cost_segments(products: DataFrame) -> DataFrame:
    """Number of current products per unit-cost band."""
    return (products.groupBy(cost_band(F.col("cost")).alias("cost_band"))
            .agg(F.count(F.lit(1)).alias("products")))


def sales_cube(fact: DataFrame, products: DataFrame, customers: DataFrame,
               products_rows: int | None = None, customers_rows: int | None = None) -> DataFrame:
    """Dated sales by order year, customer country and product category, with every subtotal.

    ``by_year``, ``by_country`` and ``by_category`` tell which of them a row is
    split by; NULL is a value of its own. Countries and categories equal up to
    case and trailing spaces are one value.
    """
    lines = (fact.filter(F.col("order_date").isNotNull())
             .groupBy(F.year("order_date").alias("year"), "order_number", "customer_key",
                      "product_key")
             .agg(_sum0("sales_amount").alias("sales"), _sum0("quantity").alias("qty")))
    lines = _attach(lines, products, "product_key", ["category"], products_rows)
    lines = _attach(lines, customers, "customer_key", ["country"], customers_rows)
    checkpoint_dir(fact.sparkSession)
    # Read three times below, so the lines are computed once.
    lines = lines.select("year", "country", "category", "order_number", "customer_key", "sales",
                         "qty").checkpoint()
    keys = ["year", "_country_key", "_category_key"]
    flags = ["by_year", "by_country", "by_category"]
    match = {"_country_key": match_key("country"), "_category_key": match_key("category")}
    # One row per exact spelling, so subtotals and spellings are taken from few rows.
    spellings = (lines.groupBy("year", "country", "category")
                 .agg(F.sum("sales").alias("sales"), F.sum("qty").alias("qty")).withColumns(match))
    totals = spellings.cube(*keys).agg(
        *[(F.grouping(k) == 0).alias(f) for k, f in zip(keys, flags)],
        F.min("country").alias("country"), F.min("category").alias("category"),
        F.sum("sales").alias("total_sales"), F.sum("qty").alias("total_quantity"))

    def subtotal(kept: tuple[bool, ...]) -> Callable[[Column], Column]:
        """The subtotal that a cell falls in if it is split by the ``kept`` keys only."""
        return lambda cell: F.struct(*[F.lit(k).alias(f) for k, f in zip(kept, flags)],
                                     *[F.when(F.lit(k), cell[key]).alias(key) for k, key in zip(kept, keys)])

    def subtotals(counted: str, name: str) -> DataFrame:
        """In how many distinct values of ``counted`` each subtotal occurs."""
        cells = (lines.filter(F.col(counted).isNotNull()).select(counted, "year", *[
            c.alias(k) for k, c in match.items()]).groupBy(counted)
            .agg(F.collect_set(F.struct(*keys)).alias("cells")))
        # Each value names its subtotals once, and these are counted before they are shuffled.
        levels = [F.transform("cells", subtotal(kept)) for kept in product((False, True), repeat=len(keys))]
        return (cells.select(F.inline(F.array_distinct(F.concat(*levels))))
                .groupBy(*flags, *keys).agg(F.count(F.lit(1)).alias(name)))

    cube = totals.unionByName(subtotals("order_number", "orders"), allowMissingColumns=True)
    cube = cube.unionByName(subtotals("customer_key", "customers"), allowMissingColumns=True)
    zero = F.lit(0)
    cube = cube.groupBy(*flags, *keys).agg(
        F.min("country").alias("country"), F.min("category").alias("category"),
        *[F.coalesce(F.sum(c), zero).cast("long").alias(c)
          for c in ("orders", "customers", "total_sales", "total_quantity")])
    return cube.select(
        "by_year", "by_country", "by_category", "year",
        *[F.when(F.col(f"by_{n}"), F.col(n)).alias(n) for n in ("country", "category")],
        "orders", "customers", "total_sales", "total_quantity")


def monthly_margin_as_sold(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly margin at the unit cost of the product version valid on each order date.

    ``sales`` and ``versions`` are silver tables. Of several valid versions the
    latest start counts, then the largest id, then the highest cost. Lines are
    summed per product and day first, so a popular product joins as one row per
    day. Lines without a valid version count as unmatched and cost nothing.
    """
    days = (sales.filter(F.col("sls_order_dt").isNotNull())
            .groupBy(match_key("sls_prd_key").alias("key"), F.col("sls_order_dt").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), _sum0("sls_sales").alias("sales"),
                 _sum0("sls_quantity").alias("qty")))
    known = versions.select(match_key("prd_key").alias("version_key"), "prd_id", "prd_cost",
                            "prd_start_dt", "prd_end_dt")
    valid = ((F.col("key") == F.col("version_key"))
             & (F.col("prd_start_dt").isNull() | (F.col("prd_start_dt") <= F.col("day")))
             & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("day"))))
    found = F.when(F.col("version_key").isNotNull(), F.struct("prd_start_dt", "prd_id", "prd_cost"))
    costed = (days.join(known, valid, "left").groupBy("key", "day", "lines", "sales", "qty")
              .agg(F.max(found).alias("version")))
    matched = F.col("version").isNotNull()
    months = costed.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("lines").alias("order_lines"),
        F.sum(F.when(matched, 0).otherwise(F.col("lines"))).alias("unmatched_lines"),
        F.sum("sales").alias("total_sales"),
        F.sum(F.when(matched, F.col("sales")).otherwise(0)).alias("matched_sales"),
        F.coalesce(F.sum(F.col("qty") * F.col("version.prd_cost")), F.lit(0)).alias("total_cost"))
    return months.withColumn("margin", F.col("matched_sales") - F.col("total_cost"))


def customer_rfm_scores(fact: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary value of every buying customer, scored from 1 to 5.

    A score is 1 plus five times the share of customers that are strictly worse,
    rounded down, so equal values score alike. Customers without a dated order
    are left out.
    """
    totals = (fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key")
              .agg(F.datediff(as_of_date(as_of), F.max("order_date")).alias("recency_days"),
                   _count_distinct_non_null("order_number").alias("frequency"),
                   _sum0("sales_amount").alias("monetary"))
              .filter(F.col("recency_days").isNotNull())
              .withColumns({"_f": -F.col("frequency"), "_m": -F.col("monetary")}).checkpoint())
    customers = F.lit(totals.count())
    scored = totals
    for value, score in (("recency_days", "r_score"), ("_f", "f_score"), ("_m", "m_score")):
        # The highest value is the worst, so a rank counts the worse customers plus one.
        scored = rank_within_key(scored, F.lit(0), value, "_rank")
        scored = scored.withColumn(
            score, (1 + F.floor(5 * (F.col("_rank").cast("long") - 1) / customers)).cast("int")).drop("_rank")
    return scored.drop("_f", "_m")


# Reference SQL (DuckDB dialect) for the reports, over the gold tables.
MONTHLY_SALES_BY_CATEGORY_SQL = ("""
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, min(p.category) AS category,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS sales_amount,
       count(*) AS order_lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY CAST(date_trunc('month', f.order_date) AS DATE), upper(rtrim(p.category, ' '))
""")

_RUN_DATE = "DATE '2025-01-01'"


def _sql_months(a: str, b: str) -> str:
    return f"((year({b}) - year({a})) * 12 + month({b}) - month({a}))"


def _sql_age(birth: str) -> str:
    return (f"(year({_RUN_DATE}) - year({birth}) - CASE WHEN month({_RUN_DATE}) < month({birth}) "
            f"OR (month({_RUN_DATE}) = month({birth}) AND day({_RUN_DATE}) < day({birth})) "
            f"THEN 1 ELSE 0 END)")


def _sql_sum0(c: str) -> str:
    return f"CAST(coalesce(sum({c}), 0) AS BIGINT)"


CUSTOMER_BEHAVIOR_SQL = (f"""
SELECT f.customer_key, min(c.customer_id) AS customer_id,
       count(DISTINCT f.order_number) AS orders, count(DISTINCT f.product_key) AS products,
       {_sql_sum0('f.sales_amount')} AS total_sales, {_sql_sum0('f.quantity')} AS total_quantity,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       CAST({_RUN_DATE} - max(f.order_date) AS INTEGER) AS days_since_last_order
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.customer_key IS NOT NULL
GROUP BY f.customer_key
""")

PRODUCT_PERFORMANCE_SQL = (f"""
SELECT t.product_key, p.product_number, p.category, t.units, t.total_sales, t.orders,
       t.total_sales - t.units * p.cost AS margin,
       CAST(rank() OVER (PARTITION BY upper(rtrim(p.category, ' '))
                         ORDER BY t.total_sales DESC) AS INTEGER) AS category_rank
FROM (SELECT product_key, {_sql_sum0('quantity')} AS units,
             {_sql_sum0('sales_amount')} AS total_sales, count(DISTINCT order_number) AS orders
      FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) t
LEFT JOIN dim_products p ON t.product_key = p.product_key
""")


def _sales_trends_sql(grain: str) -> str:
    return (f"""
SELECT period_start, total_sales, orders, customers,
       CAST(sum(total_sales) OVER (ORDER BY period_start
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
       total_sales - lag(total_sales) OVER (ORDER BY period_start) AS change_from_previous
FROM (SELECT CAST(date_trunc('{grain}', order_date) AS DATE) AS period_start,
             {_sql_sum0('sales_amount')} AS total_sales,
             count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) p
""")


SALES_TRENDS_SQL = _sales_trends_sql("month")
SALES_TRENDS_YEARLY_SQL = _sales_trends_sql("year")

SALES_MEASURES_SUMMARY_SQL = (f"""
SELECT {_sql_sum0('sales_amount')} AS total_sales, {_sql_sum0('quantity')} AS total_quantity,
       avg(price) AS avg_price, count(*) AS order_lines, count(DISTINCT order_number) AS orders,
       (SELECT count(*) FROM dim_products) AS products,
       (SELECT count(*) FROM dim_customers) AS customers,
       count(DISTINCT customer_key) AS customers_with_orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_sales
""")

SALES_BY_COUNTRY_SQL = (f"""
SELECT min(c.country) AS country, count(DISTINCT f.customer_key) AS customers,
       count(DISTINCT f.order_number) AS orders, {_sql_sum0('f.sales_amount')} AS total_sales,
       {_sql_sum0('f.quantity')} AS total_quantity
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY upper(rtrim(c.country, ' '))
""")

_PER_CUSTOMER_SALES = f"""(SELECT customer_key, {_sql_sum0('sales_amount')} AS sales
      FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)"""

CUSTOMER_DEMOGRAPHIC_SALES_SQL = (f"""
SELECT c.gender, c.marital_status, count(*) AS customers, count(s.customer_key) AS buyers,
       {_sql_sum0('s.sales')} AS total_sales
FROM dim_customers c LEFT JOIN {_PER_CUSTOMER_SALES} s ON c.customer_key = s.customer_key
GROUP BY c.gender, c.marital_status
""")

TOP_PRODUCTS_BY_REVENUE_SQL = (f"""
SELECT * FROM (
  SELECT t.product_key, p.product_number, p.product_name, p.category, t.total_sales,
         CAST(rank() OVER (ORDER BY t.total_sales DESC) AS INTEGER) AS sales_rank
  FROM (SELECT product_key, {_sql_sum0('sales_amount')} AS total_sales
        FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) t
  LEFT JOIN dim_products p ON t.product_key = p.product_key) r
WHERE sales_rank <= 10
""")

TOP_CUSTOMERS_BY_REVENUE_SQL = (f"""
SELECT * FROM (
  SELECT t.customer_key, c.customer_id, c.first_name, c.last_name, c.country, t.total_sales,
         t.orders, CAST(rank() OVER (ORDER BY t.total_sales DESC) AS INTEGER) AS sales_rank
  FROM (SELECT customer_key, {_sql_sum0('sales_amount')} AS total_sales,
               count(DISTINCT order_number) AS orders
        FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) t
  LEFT JOIN dim_customers c ON t.customer_key = c.customer_key) r
WHERE sales_rank <= 10
""")

CATEGORY_SHARE_OF_SALES_SQL = (f"""
SELECT category, total_sales,
       CASE WHEN sum(total_sales) OVER () = 0 THEN NULL
            ELSE 100.0 * total_sales / sum(total_sales) OVER () END AS share_pct
FROM (SELECT min(p.category) AS category, {_sql_sum0('f.sales_amount')} AS total_sales
      FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY upper(rtrim(p.category, ' '))) g
""")

SALES_BY_PRODUCT_LINE_SQL = (f"""
SELECT p.product_line, count(DISTINCT f.product_key) AS products,
       {_sql_sum0('f.quantity')} AS total_quantity, {_sql_sum0('f.sales_amount')} AS total_sales
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_line
""")

CUSTOMER_AGE_GROUPS_SQL = (f"""
SELECT age_group, count(*) AS customers, {_sql_sum0('s.sales')} AS total_sales
FROM (SELECT customer_key,
             CASE WHEN a IS NULL THEN 'unknown' WHEN a < 20 THEN 'under 20'
                  WHEN a < 30 THEN '20-29' WHEN a < 40 THEN '30-39' WHEN a < 50 THEN '40-49'
                  ELSE '50+' END AS age_group
      FROM (SELECT customer_key, {_sql_age('birthdate')} AS a FROM dim_customers) x) c
LEFT JOIN {_PER_CUSTOMER_SALES} s ON c.customer_key = s.customer_key
GROUP BY age_group
""")

_SEGMENT = ("CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' "
            "WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END")

_CUSTOMER_TOTALS = f"""(SELECT customer_key, {_sql_sum0('sales_amount')} AS total_sales,
        {_sql_sum0('quantity')} AS total_quantity, count(DISTINCT order_number) AS orders,
        count(DISTINCT product_key) AS products, min(order_date) AS first_order,
        max(order_date) AS last_order,
        {_sql_months('min(order_date)', 'max(order_date)')} AS lifespan
      FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)"""

CUSTOMER_SPEND_SEGMENTS_SQL = (f"""
SELECT segment, count(*) AS customers, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM (SELECT total_sales, {_SEGMENT} AS segment FROM {_CUSTOMER_TOTALS} t) s
GROUP BY segment
""")

CUSTOMER_REPORT_SQL = (f"""
SELECT t.customer_key, c.customer_number,
       concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
       CAST({_sql_age('c.birthdate')} AS INTEGER) AS age, {_SEGMENT} AS segment,
       t.orders, t.total_sales, t.total_quantity, t.products, t.last_order AS last_order_date,
       CAST(t.lifespan AS INTEGER) AS lifespan_months,
       CAST({_sql_months('t.last_order', _RUN_DATE)} AS INTEGER) AS recency_months,
       CASE WHEN t.orders = 0 THEN 0.0 ELSE t.total_sales / t.orders END AS avg_order_value,
       CASE WHEN t.lifespan IS NULL OR t.lifespan = 0 THEN CAST(t.total_sales AS DOUBLE)
            ELSE t.total_sales / t.lifespan END AS avg_monthly_spend
FROM {_CUSTOMER_TOTALS} t LEFT JOIN dim_customers c ON t.customer_key = c.customer_key
""")

PRODUCT_REPORT_SQL = (f"""
SELECT t.product_key, p.product_name, p.category, p.subcategory, p.cost,
       t.last_sale AS last_sale_date,
       CAST({_sql_months('t.last_sale', _RUN_DATE)} AS INTEGER) AS recency_months,
       CAST(t.lifespan AS INTEGER) AS lifespan_months, t.orders, t.customers, t.total_sales,
       t.total_quantity, t.avg_selling_price,
       CASE WHEN t.orders = 0 THEN 0.0 ELSE t.total_sales / t.orders END AS avg_order_revenue,
       CASE WHEN t.lifespan IS NULL OR t.lifespan = 0 THEN CAST(t.total_sales AS DOUBLE)
            ELSE t.total_sales / t.lifespan END AS avg_monthly_revenue,
       CASE WHEN t.total_sales > 50000 THEN 'High-Performer'
            WHEN t.total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS performance
FROM (SELECT product_key, max(order_date) AS last_sale,
             {_sql_months('min(order_date)', 'max(order_date)')} AS lifespan,
             count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
             {_sql_sum0('sales_amount')} AS total_sales, {_sql_sum0('quantity')} AS total_quantity,
             avg(CASE WHEN quantity > 0 AND sales_amount IS NOT NULL
                      THEN CAST(sales_amount AS DOUBLE) / quantity END) AS avg_selling_price
      FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) t
LEFT JOIN dim_products p ON t.product_key = p.product_key
""")

YEARLY_PRODUCT_PERFORMANCE_SQL = (f"""
SELECT y.product_key, y.product_name, y.year, y.total_sales,
       avg(y.total_sales) OVER (PARTITION BY y.product_key) AS avg_sales,
       y.total_sales - avg(y.total_sales) OVER (PARTITION BY y.product_key) AS diff_from_avg,
       prev.total_sales AS previous_year_sales,
       y.total_sales - prev.total_sales AS change_from_previous_year
FROM (SELECT f.product_key, min(p.product_name) AS product_name,
             CAST(year(f.order_date) AS INTEGER) AS year,
             {_sql_sum0('f.sales_amount')} AS total_sales
      FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.order_date IS NOT NULL GROUP BY f.product_key, year(f.order_date)) y
LEFT JOIN (SELECT f.product_key, CAST(year(f.order_date) AS INTEGER) AS year,
                  {_sql_sum0('f.sales_amount')} AS total_sales
           FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
           WHERE f.order_date IS NOT NULL GROUP BY f.product_key, year(f.order_date)) prev
  ON prev.product_key = y.product_key AND prev.year = y.year - 1
""")

CUSTOMER_COHORTS_SQL = (f"""
SELECT c.cohort_month,
       CAST({_sql_months('c.cohort_month', 'f.order_date')} AS INTEGER) AS month_offset,
       count(DISTINCT f.customer_key) AS customers
FROM fact_sales f
JOIN (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
      GROUP BY customer_key) c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
""")

ORDER_FULFILMENT_LEAD_TIMES_SQL = ("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS order_lines,
       count(shipping_date) AS shipped_lines,
       avg(shipping_date - order_date) AS avg_days_to_ship,
       CAST(max(shipping_date - order_date) AS INTEGER) AS max_days_to_ship,
       count(CASE WHEN shipping_date < order_date THEN 1 END) AS lines_shipped_before_order,
       count(CASE WHEN shipping_date > due_date THEN 1 END) AS lines_shipped_after_due
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1
""")

ORDER_SUMMARY_SQL = (f"""
SELECT order_number, count(*) AS order_lines, count(DISTINCT product_key) AS products,
       min(customer_key) AS customer_key, min(order_date) AS order_date,
       {_sql_sum0('sales_amount')} AS total_sales, {_sql_sum0('quantity')} AS total_quantity
FROM fact_sales GROUP BY order_number
""")

PRODUCT_COST_SEGMENTS_SQL = ("""
SELECT CASE WHEN cost IS NULL THEN 'unknown' WHEN cost < 100 THEN 'below 100'
            WHEN cost < 500 THEN '100-499' WHEN cost < 1000 THEN '500-999' ELSE '1000+' END
         AS cost_band,
       count(*) AS products
FROM dim_products GROUP BY 1
""")


def cohort_retention_rates(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort still buying at each month offset.

    Built on the cohort table, which has one row per cohort and offset, so
    the per-cohort window runs over a bounded set.
    """
    cohorts = customer_cohorts(fact)
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month", "month_offset", "customers", size.alias("cohort_customers"),
        (F.col("customers") * F.lit(100.0) / size).alias("retention_pct"))


def product_version_history(products: DataFrame) -> DataFrame:
    """Per product number (cleansed, compared up to case and trailing spaces): its
    versions, first and latest start, open versions, and cost of the first and of
    the latest open version."""
    # Versions are ordered by start, then id, then cost, with NULLs lowest.
    order = F.struct(F.coalesce("prd_start_dt", F.lit("0001-01-01").cast("date")),
                     F.coalesce("prd_id", F.lit(-2**63)), F.col("prd_cost"))
    first = F.min_by(F.struct("prd_cost"), order)
    latest_open = F.max_by(F.struct("prd_cost"), F.when(F.col("prd_end_dt").isNull(), order))
    return (products.filter(F.col("prd_key").isNotNull())
            .groupBy(match_key("prd_key").alias("product_key_match"))
            .agg(F.min("prd_key").alias("product_number"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("prd_start_dt").alias("first_start"),
                 F.max("prd_start_dt").alias("last_start"),
                 F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("open_versions"),
                 first.alias("_first"), latest_open.alias("_open"))
            .select("product_number", "versions", "first_start", "last_start", "open_versions",
                    F.col("_first.prd_cost").alias("first_cost"),
                    F.col("_open.prd_cost").alias("current_cost")))


COHORT_RETENTION_RATES_SQL = (f"""
SELECT cohort_month, month_offset, customers,
       max(CASE WHEN month_offset = 0 THEN customers END)
         OVER (PARTITION BY cohort_month) AS cohort_customers,
       customers * 100.0 / max(CASE WHEN month_offset = 0 THEN customers END)
         OVER (PARTITION BY cohort_month) AS retention_pct
FROM (SELECT c.cohort_month,
             CAST({_sql_months('c.cohort_month', 'f.order_date')} AS INTEGER) AS month_offset,
             count(DISTINCT f.customer_key) AS customers
      FROM fact_sales f
      JOIN (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
            FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
            GROUP BY customer_key) c ON f.customer_key = c.customer_key
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2) t
""")

PRODUCT_VERSION_HISTORY_SQL = ("""
SELECT min(prd_key) AS product_number, count(*) AS versions,
       min(prd_start_dt) AS first_start, max(prd_start_dt) AS last_start,
       count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions,
       arg_min(prd_cost, (coalesce(prd_start_dt, DATE '0001-01-01'),
                          coalesce(prd_id, -9223372036854775808), prd_cost)) AS first_cost,
       arg_max(prd_cost, (coalesce(prd_start_dt, DATE '0001-01-01'),
                          coalesce(prd_id, -9223372036854775808), prd_cost))
         FILTER (WHERE prd_end_dt IS NULL) AS current_cost
FROM silver_crm_prd_info WHERE prd_key IS NOT NULL
GROUP BY upper(rtrim(prd_key, ' '))
""")
