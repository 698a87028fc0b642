"""Table schemas of the three layers, code mappings and column descriptions."""

from __future__ import annotations

from pyspark.sql import types as T

# Every extract text column is declared as at most this many characters.
TEXT_LIMIT = 50

# The label used for an unknown or missing code, distinct from NULL.
UNKNOWN = "n/a"

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Bronze: typed copies of the six delivered files, in delivery column order.
BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D)),
    "crm_prd_info": _schema(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I), ("prd_line", _S),
        ("prd_start_dt", _TS), ("prd_end_dt", _TS)),
    "crm_sales_details": _schema(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _I),
        ("sls_ship_dt", _I), ("sls_due_dt", _I), ("sls_sales", _I), ("sls_quantity", _I),
        ("sls_price", _I)),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S)),
    "erp_px_cat_g1v2": _schema(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

TABLES = tuple(BRONZE)

# Delivered file name of each bronze table.
FILE_NAMES = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_az12": "cust_az12.csv",
    "erp_loc_a101": "loc_a101.csv",
    "erp_px_cat_g1v2": "px_cat_g1v2.csv",
}
TABLE_OF_FILE = {file: table for table, file in FILE_NAMES.items()}

# Silver: cleansed tables, each stamped with the load time.
SILVER = {
    "crm_cust_info": _schema(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D),
        ("dwh_create_date", _TS)),
    "crm_prd_info": _schema(
        ("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _D), ("prd_end_dt", _D), ("dwh_create_date", _TS)),
    "crm_sales_details": _schema(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _D),
        ("sls_ship_dt", _D), ("sls_due_dt", _D), ("sls_sales", _I), ("sls_quantity", _I),
        ("sls_price", _I), ("dwh_create_date", _TS)),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S), ("dwh_create_date", _TS)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S), ("dwh_create_date", _TS)),
    "erp_px_cat_g1v2": _schema(
        ("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S), ("dwh_create_date", _TS)),
}

# Gold: the star schema.
GOLD = {
    "dim_customers": _schema(
        ("customer_key", _L), ("customer_id", _L), ("customer_number", _S), ("first_name", _S),
        ("last_name", _S), ("country", _S), ("marital_status", _S), ("gender", _S),
        ("birthdate", _D), ("create_date", _D)),
    "dim_products": _schema(
        ("product_key", _L), ("product_id", _L), ("product_number", _S), ("product_name", _S),
        ("category_id", _S), ("category", _S), ("subcategory", _S),
        ("maintenance_required", _S), ("cost", _I), ("product_line", _S), ("start_date", _D)),
    "fact_sales": _schema(
        ("order_number", _S), ("product_key", _L), ("customer_key", _L), ("order_date", _D),
        ("shipping_date", _D), ("due_date", _D), ("sales_amount", _I), ("quantity", _I),
        ("price", _I)),
}

# Code-to-label mappings applied to trimmed, upper-cased codes.
MARITAL_STATUS_LABELS = {"S": "Single", "M": "Married"}
CRM_GENDER_LABELS = {"F": "Female", "M": "Male"}
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_LABELS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# How each published gold column comes about, and what its NULL or "n/a" means.
GOLD_DESCRIPTIONS = {
    "dim_customers": {
        "customer_key": "1 to N in id order, numbered afresh by every build. Joins to fact_sales.",
        "customer_id": "Id from the CRM. One row per id unless an ERP number repeats.",
        "customer_number": "Links to the ERP, whatever its case and trailing spaces.",
        "first_name": "From the id's latest record, without outer spaces.",
        "last_name": "From the id's latest record, without outer spaces.",
        "country": "From the ERP, with codes spelled out. n/a: left blank there. NULL: not in the ERP.",
        "marital_status": "Decoded from S and M. n/a: any other code, or none.",
        "gender": "From the CRM, else from the ERP. n/a: neither has a known code.",
        "birthdate": "From the ERP. NULL: unknown there, or later than the load.",
        "create_date": "Of the record that won as the latest. NULL: all of them were undated.",
    },
    "dim_products": {
        "product_key": "1 to N in id order, numbered afresh by every build. Joins to fact_sales.",
        "product_id": "Id of the version that has no successor.",
        "product_number": "The raw product key from its seventh character on.",
        "product_name": "As delivered, outer spaces included.",
        "category_id": "First five characters of the raw product key, with _ for the hyphen.",
        "category": "Looked up by category_id. NULL: the ERP doesn't list that id.",
        "subcategory": "Looked up by category_id. NULL: the ERP doesn't list that id.",
        "maintenance_required": "Looked up by category_id. NULL: unlisted, or left empty.",
        "cost": "Of this version. 0 also stands for a missing cost.",
        "product_line": "Decoded from M, R, S and T. n/a: any other code, or none.",
        "start_date": "First day of this version, without its time of day.",
    },
    "fact_sales": {
        "order_number": "Shared by all lines of an order.",
        "product_key": "Today's version of the product. NULL: no current product has that number.",
        "customer_key": "NULL: the CRM doesn't know the customer.",
        "order_date": "NULL: the delivered number is no calendar day.",
        "shipping_date": "NULL: the delivered number is no calendar day.",
        "due_date": "NULL: the delivered number is no calendar day.",
        "sales_amount": "Recomputed from quantity and price where they disagreed with it.",
        "quantity": "As delivered.",
        "price": "Derived from amount and quantity where it was missing.",
    },
}


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
