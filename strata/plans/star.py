"""Cleanse the six extracts and build the star schema from them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from strata.operators.cleanse import CLEANSERS
from strata.operators.modeling import dim_customers_keyed, dim_products_keyed, fact_sales
from strata.session import checkpoint_dir


@dataclass(frozen=True)
class Star:
    """Silver tables, the two numbered dimensions with their row counts, and the fact."""

    silver: dict[str, DataFrame]
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customers_rows: int
    products_rows: int


def cleanse(bronze: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """Apply each table's cleansing rules; all tables carry the same load time."""
    return {name: CLEANSERS[name](df, as_of) for name, df in bronze.items()}


def build_star(silver: dict[str, DataFrame]) -> Star:
    """Number both dimensions (each fixed once) and look their keys up for the fact.

    The two numberings are independent Spark jobs, so they are submitted from
    two driver threads and share the cluster instead of running one after
    the other.
    """
    checkpoint_dir(silver["crm_cust_info"].sparkSession)
    with ThreadPoolExecutor(max_workers=2, thread_name_prefix="strata-dims") as pool:
        pending_customers = pool.submit(
            dim_customers_keyed, silver["crm_cust_info"], silver["erp_cust_az12"],
            silver["erp_loc_a101"])
        pending_products = pool.submit(
            dim_products_keyed, silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
        customers, products = pending_customers.result(), pending_products.result()
    fact = fact_sales(silver["crm_sales_details"], products.df, customers.df,
                      products_rows=products.rows, customers_rows=customers.rows)
    return Star(silver, customers.df, products.df, fact, customers.rows, products.rows)
