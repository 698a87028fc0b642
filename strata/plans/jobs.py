"""Ready-to-run jobs: each reads the extract tables of a folder and returns one result.

Every job takes ``(spark, folder)`` plus optional parameters; ``as_of`` is the
run time that dates are judged against (future birthdates, ages, recency) and
that stamps the silver rows.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import baskets as B
from strata.operators import cleanse as C
from strata.operators import modeling as M
from strata.operators import quality as Q
from strata.operators import reports as R
from strata.operators import sketches as S
from strata.operators.forecast import forecast_sales
from strata.operators.repurchase import repurchase_scores
from strata.plans import deliveries as D
from strata.plans import warehouse as W
from strata.plans.erasure import erase_inactive_customers as erase_customers
from strata.plans.star import Star, build_star, cleanse
from strata.schemas import BRONZE
from strata.session import checkpoint_dir
from strata.sources import extracts as X
from strata.sources.tables import is_single_file, read_extract_tables, read_table
from strata.sources.warehouse import LoadFailed, Warehouse, delete_folder, new_run_id
from strata.streaming import orders as SO
from strata.streaming import sales as ST

# Run time used when a job is not given one, so that repeated runs agree.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def star(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> Star:
    """Cleanse the six extract tables of ``folder`` and build the star schema."""
    return build_star(cleanse(read_extract_tables(spark, folder), as_of))


def _silver(spark: SparkSession, folder: str, table: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.CLEANSERS[table](read_table(spark, folder, table), as_of)


# ---------------------------------------------------------------- silver

def clean_customers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver customers: the latest record per id, names trimmed, codes labelled."""
    return _silver(spark, folder, "crm_cust_info", as_of)


def clean_products(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver product versions: category id split off, cost and line repaired, validity derived."""
    return _silver(spark, folder, "crm_prd_info", as_of)


def clean_sales(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver sales lines: integer dates parsed, amounts and prices repaired."""
    return _silver(spark, folder, "crm_sales_details", as_of)


def clean_sales_price_variant(spark: SparkSession, folder: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver sales with the price rule that repairs non-positive prices instead."""
    return C.clean_sales(read_table(spark, folder, "crm_sales_details"), as_of,
                         price_trigger="price")


def clean_demographics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver ERP demographics: prefix removed, future birthdates nulled, gender labelled."""
    return _silver(spark, folder, "erp_cust_az12", as_of)


def clean_locations(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver ERP locations: hyphens removed, country codes and blanks normalised."""
    return _silver(spark, folder, "erp_loc_a101", as_of)


def clean_categories(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver ERP subcategories: an unchanged copy with the load time."""
    return _silver(spark, folder, "erp_px_cat_g1v2", as_of)


# ---------------------------------------------------------------- gold

def dim_customers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension with ERP birthdate, gender and country and gap-free keys."""
    return M.dim_customers(clean_customers(spark, folder, as_of),
                           clean_demographics(spark, folder, as_of),
                           clean_locations(spark, folder, as_of))


def dim_products(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product dimension of current versions with ERP categories and gap-free keys."""
    return M.dim_products(clean_products(spark, folder, as_of),
                          clean_categories(spark, folder, as_of))


def fact_sales(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales fact: every cleansed line with product and customer keys."""
    return star(spark, folder, as_of).fact_sales


# ---------------------------------------------------------------- reports

def monthly_sales_by_category(spark: SparkSession, folder: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly sales amount and order lines per product category."""
    s = star(spark, folder, as_of)
    return R.monthly_sales_by_category(s.fact_sales, s.dim_products, s.products_rows)


def customer_behavior(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per buying customer: orders, products, spend, quantity and recency."""
    s = star(spark, folder, as_of)
    return R.customer_behavior(s.fact_sales, s.dim_customers, as_of, s.customers_rows)


def product_performance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per sold product: units, sales, orders, margin and rank in its category."""
    s = star(spark, folder, as_of)
    return R.product_performance(s.fact_sales, s.dim_products, s.products_rows)


def sales_trends(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                 grain: str = "month") -> DataFrame:
    """Sales, orders and customers per month or year, with running total and change."""
    return R.sales_trends(star(spark, folder, as_of).fact_sales, grain)


def sales_measures_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-row overview of sales, quantities, orders, products and customers."""
    s = star(spark, folder, as_of)
    return R.sales_measures_summary(s.fact_sales, s.products_rows, s.customers_rows)


def sales_by_country(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales, orders and buying customers per customer country."""
    s = star(spark, folder, as_of)
    return R.sales_by_country(s.fact_sales, s.dim_customers, s.customers_rows)


def customer_demographic_sales(spark: SparkSession, folder: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers, buyers and sales per gender and marital status."""
    s = star(spark, folder, as_of)
    return R.customer_demographic_sales(s.fact_sales, s.dim_customers)


def top_products_by_revenue(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                            k: int = 10) -> DataFrame:
    """The k best-selling products by sales amount, ties kept."""
    s = star(spark, folder, as_of)
    return R.top_products_by_revenue(s.fact_sales, s.dim_products, k, s.products_rows)


def top_customers_by_revenue(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                             k: int = 10) -> DataFrame:
    """The k customers with the highest sales, ties kept."""
    s = star(spark, folder, as_of)
    return R.top_customers_by_revenue(s.fact_sales, s.dim_customers, k, s.customers_rows)


def category_share_of_sales(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each category's sales and percentage share of all sales."""
    s = star(spark, folder, as_of)
    return R.category_share_of_sales(s.fact_sales, s.dim_products, s.products_rows)


def sales_by_product_line(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products sold, quantity and sales per product line."""
    s = star(spark, folder, as_of)
    return R.sales_by_product_line(s.fact_sales, s.dim_products, s.products_rows)


def customer_age_groups(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers and their sales per age group at the run date."""
    s = star(spark, folder, as_of)
    return R.customer_age_groups(s.fact_sales, s.dim_customers, as_of)


def customer_spend_segments(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers and sales per spending segment (VIP, Regular, New)."""
    return R.customer_spend_segments(star(spark, folder, as_of).fact_sales)


def customer_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One consolidated row per buying customer: profile, age, segment, recency, averages."""
    s = star(spark, folder, as_of)
    return R.customer_report(s.fact_sales, s.dim_customers, as_of, s.customers_rows)


def product_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One consolidated row per sold product: category, recency, customers, averages, tier."""
    s = star(spark, folder, as_of)
    return R.product_report(s.fact_sales, s.dim_products, as_of, s.products_rows)


def yearly_product_performance(spark: SparkSession, folder: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each product's yearly sales against its average year and its previous year."""
    s = star(spark, folder, as_of)
    return R.yearly_product_performance(s.fact_sales, s.dim_products, s.products_rows)


def customer_cohorts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active customers per first-purchase month and months since it."""
    return R.customer_cohorts(star(spark, folder, as_of).fact_sales)


def order_fulfilment_lead_times(spark: SparkSession, folder: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly shipping lead times, early shipments and late shipments."""
    return R.order_fulfilment_lead_times(star(spark, folder, as_of).fact_sales)


def order_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per order: lines, products, customer, date, amount and quantity."""
    return R.order_summary(star(spark, folder, as_of).fact_sales)


def cohort_retention_rates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each first-purchase cohort still buying at each month offset."""
    return R.cohort_retention_rates(star(spark, folder, as_of).fact_sales)


def product_version_history(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Versions, start dates and costs per product number, to audit validity derivation."""
    return R.product_version_history(clean_products(spark, folder, as_of))


def sales_cube(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales by order year, customer country and product category, with every subtotal."""
    s = star(spark, folder, as_of)
    return R.sales_cube(s.fact_sales, s.dim_products, s.dim_customers, s.products_rows,
                        s.customers_rows)


def monthly_margin_as_sold(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly sales margin at the unit cost valid on each order date."""
    return R.monthly_margin_as_sold(clean_sales(spark, folder, as_of),
                                    clean_products(spark, folder, as_of))


def customer_rfm_scores(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores of every buying customer."""
    return R.customer_rfm_scores(star(spark, folder, as_of).fact_sales, as_of)


def product_cost_segments(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current products per unit-cost band."""
    return R.product_cost_segments(dim_products(spark, folder, as_of))


def bought_together_products(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """For each product the k products most often bought with it, with confidence and lift."""
    return B.bought_together(read_table(spark, folder, "crm_sales_details"), k)


def recommend_products(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """For each customer the n products to offer next."""
    return B.recommend_products(read_table(spark, folder, "crm_sales_details"), n)


def sales_forecast(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, cutoff="2024-07-01",
                   horizon: int = 6) -> DataFrame:
    """Each category's expected monthly sales from the cutoff on, learnt from earlier months."""
    return forecast_sales(monthly_sales_by_category(spark, folder, as_of), cutoff, horizon)


def customer_repurchase_scores(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, cutoff="2024-07-01",
                               months: int = 6) -> DataFrame:
    """Each customer's chance of ordering again within the months after the cutoff, to aim retention offers."""
    return repurchase_scores(clean_sales(spark, folder, as_of), cutoff, months)


# ---------------------------------------------------------------- quality checks

def check_customer_id_unique(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer ids held by several silver rows, or NULL (should be empty)."""
    return Q.check_customer_id_unique(clean_customers(spark, folder, as_of))


def check_customer_key_padding(spark: SparkSession, folder: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver customer numbers starting with a space."""
    return Q.check_customer_key_padding(clean_customers(spark, folder, as_of))


def profile_marital_status(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct silver marital status labels."""
    return Q.profile_marital_status(clean_customers(spark, folder, as_of))


def check_product_id_unique(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product version ids held by several silver rows, or NULL."""
    return Q.check_product_id_unique(clean_products(spark, folder, as_of))


def check_product_name_padding(spark: SparkSession, folder: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver product names starting with a space."""
    return Q.check_product_name_padding(clean_products(spark, folder, as_of))


def check_product_cost(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver product costs that are negative or missing."""
    return Q.check_product_cost(clean_products(spark, folder, as_of))


def profile_product_line(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct silver product line labels."""
    return Q.profile_product_line(clean_products(spark, folder, as_of))


def check_product_dates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver product versions whose derived end precedes their start."""
    return Q.check_product_dates(clean_products(spark, folder, as_of))


def check_raw_due_dates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw due dates that are not positive, not eight characters or out of range."""
    return Q.check_raw_due_dates(read_table(spark, folder, "crm_sales_details"))


def check_sales_date_order(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver sales lines ordered after they were shipped or due."""
    return Q.check_sales_date_order(clean_sales(spark, folder, as_of))


def check_sales_arithmetic(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct silver amount, quantity and price triples that do not add up."""
    return Q.check_sales_arithmetic(clean_sales(spark, folder, as_of))


def check_birthdates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct silver birthdates before 1924 or after the run time."""
    return Q.check_birthdates(clean_demographics(spark, folder, as_of), as_of)


def profile_gender(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct silver ERP gender labels."""
    return Q.profile_gender(clean_demographics(spark, folder, as_of))


def profile_country(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct silver countries, sorted."""
    return Q.profile_country(clean_locations(spark, folder, as_of))


def check_category_padding(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subcategory rows whose text starts with a space."""
    return Q.check_category_padding(clean_categories(spark, folder, as_of))


def check_category_padding_both(spark: SparkSession, folder: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subcategory rows whose text starts or ends with a space."""
    return Q.check_category_padding(clean_categories(spark, folder, as_of), side="both")


def profile_maintenance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct silver maintenance flags."""
    return Q.profile_maintenance(clean_categories(spark, folder, as_of))


def check_customer_key_unique(spark: SparkSession, folder: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer surrogate keys held by several dimension rows."""
    return Q.check_customer_key_unique(dim_customers(spark, folder, as_of))


def check_product_key_unique(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product surrogate keys held by several dimension rows."""
    return Q.check_product_key_unique(dim_products(spark, folder, as_of))


def check_fact_references(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact rows whose customer or product key finds no dimension row."""
    s = star(spark, folder, as_of)
    return Q.check_fact_references(s.fact_sales, s.dim_customers, s.dim_products)


def check_lookup_key_duplicates(spark: SparkSession, folder: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lookup keys held by several rows, which multiply dimension or fact rows."""
    return Q.check_lookup_key_duplicates(
        clean_demographics(spark, folder, as_of), clean_locations(spark, folder, as_of),
        clean_categories(spark, folder, as_of), clean_products(spark, folder, as_of))


def fact_row_reconciliation(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales lines against fact rows: extra rows and lines without a product or customer."""
    s = star(spark, folder, as_of)
    return Q.fact_row_reconciliation(s.silver["crm_sales_details"], s.fact_sales)


def unmatched_customer_links(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """CRM customers that ERP demographics or locations cannot be linked to."""
    return Q.unmatched_customer_links(clean_customers(spark, folder, as_of),
                                      clean_demographics(spark, folder, as_of),
                                      clean_locations(spark, folder, as_of))


def erp_only_customers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ERP rows whose customer the CRM does not know."""
    return Q.erp_only_customers(clean_customers(spark, folder, as_of),
                                clean_demographics(spark, folder, as_of),
                                clean_locations(spark, folder, as_of))


def sales_repair_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales lines whose amount or price the cleansing changed, raw beside repaired."""
    return Q.sales_repair_report(read_table(spark, folder, "crm_sales_details"))


def validate_raw_dates_strict(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw dates that pass the length guard yet are not real calendar dates."""
    return Q.validate_raw_dates_strict(read_table(spark, folder, "crm_sales_details"))


def check_field_lengths(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Text values over the 50-character limit of the extract columns."""
    return Q.check_field_lengths(read_extract_tables(spark, folder))


def run_quality_checks_in_memory(spark: SparkSession, folder: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """The check suite over layers built in this session without writing them."""
    bronze = read_extract_tables(spark, folder)
    s = build_star(cleanse(bronze, as_of))
    tables = Q.Tables(bronze, s.silver, {"dim_customers": s.dim_customers,
                                         "dim_products": s.dim_products,
                                         "fact_sales": s.fact_sales}, as_of)
    return Q.run_checks(tables)


# ---------------------------------------------------------------- raw deliveries

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/extract_lines.parquet")


def read_customer_extract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered customer CSV lines parsed into typed rows; malformed lines left out."""
    return X.read_extract(_lines(spark, folder), "crm_cust_info")


def read_product_extract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered product CSV lines parsed into typed rows; malformed lines left out."""
    return X.read_extract(_lines(spark, folder), "crm_prd_info")


def read_sales_extract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered sales CSV lines parsed into typed rows; malformed lines left out."""
    return X.read_extract(_lines(spark, folder), "crm_sales_details")


def read_demographics_extract(spark: SparkSession, folder: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered ERP demographics lines parsed into typed rows; malformed lines left out."""
    return X.read_extract(_lines(spark, folder), "erp_cust_az12")


def quarantine_extract_rejects(spark: SparkSession, folder: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store every rejected delivered line in a quarantine table and return it."""
    wh = fresh_warehouse(spark)
    path = f"{wh.quarantine_path}/extract_lines/run={wh.run_id}"
    X.extract_rejects(_lines(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- sketches

def approx_distinct_customers_by_month(spark: SparkSession, folder: str,
                                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++)."""
    return S.approx_distinct_customers_by_month(clean_sales(spark, folder, as_of))


def approx_order_value_quantiles(spark: SparkSession, folder: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated median, 90th and 99th percentile order value per year."""
    return S.approx_order_value_quantiles(clean_sales(spark, folder, as_of))


def approx_heavy_products(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products on at least one percent of sales lines, with their line counts."""
    return S.approx_heavy_products(read_table(spark, folder, "crm_sales_details"))


# ---------------------------------------------------------------- warehouse runs

# max_errors that lets every table load, for jobs that need all layers present.
LOAD_EVERYTHING = 2**62


def fresh_warehouse(spark: SparkSession, in_catalog: bool = False, fingerprints: bool = False) -> Warehouse:
    """A new warehouse root inside the session's shared checkpoint folder, deleted when Python exits.

    The catalog names of a standing warehouse stay as they are unless asked for.
    """
    root = f"{checkpoint_dir(spark).rstrip('/')}/warehouse-{new_run_id()}"
    if not in_catalog:
        atexit.register(delete_folder, spark, root)
    return Warehouse(spark, root, in_catalog=in_catalog, fingerprints=fingerprints)


def _entries_of(step) -> list:
    try:
        return step()
    except LoadFailed as failure:
        return failure.entries


def load_bronze(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                max_errors: int = 10) -> DataFrame:
    """Load the six extracts into a new warehouse's bronze layer; audit rows per table."""
    wh = fresh_warehouse(spark)
    entries = _entries_of(lambda: W.load_bronze(wh, read_extract_tables(spark, folder),
                                                max_errors))
    return W.audit_frame(wh, entries)


def load_bronze_from_extracts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                              batch_id: int | None = None, max_errors: int = 10) -> DataFrame:
    """Load one delivery (by default the latest) from raw lines into bronze."""
    lines = _lines(spark, folder)
    if batch_id is None:
        batch_id = lines.agg(F.max("batch_id")).first()[0]
    wh = fresh_warehouse(spark)
    entries = _entries_of(lambda: W.load_bronze_from_extracts(wh, lines, batch_id, max_errors))
    return W.audit_frame(wh, entries).select(
        "table_name", "rows_read", "rows_written", "rows_rejected", "status")


def _loaded(spark: SparkSession, folder: str, max_errors: int = LOAD_EVERYTHING) -> Warehouse:
    wh = fresh_warehouse(spark)
    W.load_bronze(wh, read_extract_tables(spark, folder), max_errors)
    return wh


def load_silver(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load bronze, then rebuild silver from it; the silver audit rows."""
    wh = _loaded(spark, folder)
    return W.audit_frame(wh, _entries_of(lambda: W.load_silver(wh, as_of)))


def build_gold(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load bronze and silver, then materialise the star schema; the gold audit rows."""
    wh = _loaded(spark, folder)
    W.load_silver(wh, as_of)
    return W.audit_frame(wh, _entries_of(lambda: W.build_gold(wh)))


def run_quality_checks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load all layers, then run and store the 19-check suite; one row per check."""
    wh = _loaded(spark, folder)
    W.load_silver(wh, as_of)
    W.build_gold(wh)
    return W.run_quality_checks(wh, as_of)


def refresh_warehouse(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                      max_errors: int = LOAD_EVERYTHING) -> DataFrame:
    """Extracts to bronze, silver, gold and checks in one run; the audit rows.

    Raises :class:`LoadFailed` when a table has more than ``max_errors`` rejects.
    """
    wh = fresh_warehouse(spark)
    tables = read_extract_tables(spark, folder)
    return W.audit_frame(wh, W.refresh_warehouse(wh, tables, as_of, max_errors))


def publish_model(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh a warehouse and publish its layers for SQL; one row per gold column."""
    wh = fresh_warehouse(spark, in_catalog=True)
    W.refresh_warehouse(wh, read_extract_tables(spark, folder), as_of, LOAD_EVERYTHING)
    return W.publish_model(wh)


def layer_row_reconciliation(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per table in bronze, silver and gold, computed without writing."""
    return W.layer_row_counts(read_extract_tables(spark, folder), as_of)


def refresh_reports(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the star schema once and six report tables from it; rows and sales per report."""
    wh = _loaded(spark, folder)
    W.load_silver(wh, as_of)
    W.build_gold(wh)
    W.refresh_reports(wh, as_of)
    return W.report_totals(wh)


def load_audit_history(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, runs: int = 3) -> DataFrame:
    """Refresh one warehouse several times; its audit by run, with a comparison of full contents."""
    wh = fresh_warehouse(spark, fingerprints=True)
    for _ in range(runs):
        W.refresh_warehouse(wh, read_extract_tables(spark, folder), as_of, LOAD_EVERYTHING)
    return W.load_history(wh)


def profile_warehouse(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load all layers and profile every column of their tables, to spot gaps and skew."""
    wh = _loaded(spark, folder)
    W.load_silver(wh, as_of)
    W.build_gold(wh)
    return W.profile_columns(wh)


def erase_inactive_customers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                             cutoff="2022-01-01") -> DataFrame:
    """Load all layers, then erase customers inactive since the cutoff; rows per table before and after."""
    wh = _loaded(spark, folder)
    W.load_silver(wh, as_of)
    W.build_gold(wh)
    return erase_customers(wh, cutoff, as_of)


# ---------------------------------------------------------------- series of deliveries

def _delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/delivery_lines.parquet")


def refresh_from_deliveries(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge a series of deliveries into all layers; monthly sales per category from the result."""
    wh = fresh_warehouse(spark)
    D.refresh_from_deliveries(wh, _delivery_lines(spark, folder), as_of)
    products = wh.read("gold", "dim_products")
    return R.monthly_sales_by_category(wh.read("gold", "fact_sales"), products, products.count())


def delivery_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The records that each delivery brought new or changed."""
    return D.changed_records(_delivery_lines(spark, folder))


def load_failures_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, max_errors: int = 10) -> DataFrame:
    """Load deliveries in turn; per failed file, the error and the delivery that readers kept."""
    wh = fresh_warehouse(spark)
    D.load_each_delivery(wh, _delivery_lines(spark, folder), max_errors)
    return D.load_failures(wh)


def load_sales_strict(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load sales deliveries in turn, refusing those with impossible dates; what is live after each."""
    return D.load_sales_strictly(fresh_warehouse(spark), _delivery_lines(spark, folder), as_of)


# ---------------------------------------------------------------- streams

def _stream_root(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/stream-{new_run_id()}"


def _stream_source(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Folder to stream and file filter for a table kept as ``<folder>/<table>.parquet``.

    A table stored as a single file is streamed from its folder with a
    file-name filter; a table stored as a folder is streamed directly.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if is_single_file(spark, path):
        return folder, f"{table}.parquet"
    return path, None


def stream_clean_sales(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleanse the sales table as a stream into a silver sink; the sink's rows."""
    root = _stream_root(spark)
    source, glob = _stream_source(spark, folder, "crm_sales_details")
    ST.clean_sales_stream(spark, source, f"{root}/silver_sales", f"{root}/_checkpoint",
                          as_of, file_glob=glob).awaitTermination()
    return spark.read.parquet(f"{root}/silver_sales")


def stream_sales_extract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Parse delivered sales lines as a stream; the accepted rows."""
    root = _stream_root(spark)
    source, glob = _stream_source(spark, folder, "extract_lines")
    ST.sales_extract_stream(spark, source, root, f"{root}/_checkpoint",
                            file_glob=glob).awaitTermination()
    schema = "batch_id bigint, line_no bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in BRONZE["crm_sales_details"].fields)
    return ST.read_stream_output(spark, f"{root}/accepted", schema)


def stream_daily_sales(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily sales totals maintained by a stream; the current daily table."""
    root = _stream_root(spark)
    source, glob = _stream_source(spark, folder, "crm_sales_details")
    ST.daily_sales_stream(spark, source, root, f"{root}/_checkpoint", as_of,
                          file_glob=glob).awaitTermination()
    updates = ST.read_stream_output(spark, f"{root}/order_updates", ST.ORDER_UPDATES_SCHEMA)
    return ST.current_daily_sales(updates)


def stream_current_orders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stream sales deliveries into a warehouse table of current orders; the table."""
    wh = fresh_warehouse(spark)
    source, glob = _stream_source(spark, folder, "delivery_lines")
    SO.current_orders_stream(wh, source, f"{wh.root}/_stream", file_glob=glob).awaitTermination()
    return wh.read("silver", SO.TABLE)
