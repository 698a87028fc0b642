"""Reference SQL statements (DuckDB dialect) for the queries that have one.

Each states a query's expected result independently of the Spark plan. Some
read the extract tables as views under their own names. The others read the
silver tables (``silver_crm_cust_info``, ...) and the gold tables. The
statements live beside the operators they describe; this module only
gathers them by query name.
"""

from __future__ import annotations

from strata.operators import reports, sketches


def oracle_statements() -> dict[str, str]:
    """Statements over the extract tables."""
    return {
        "approx_heavy_products": sketches.APPROX_HEAVY_PRODUCTS_SQL,
    }
