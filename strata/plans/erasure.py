"""Erasure of the personal data of long inactive customers, while their sales stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key, parse_int_date, remove_separator, strip_prefix
from strata.operators.cleanse import conform, drop_null_keys
from strata.operators.modeling import lookup
from strata.plans.warehouse import build_gold, load_layer, load_silver, refresh_reports, run_time
from strata.schemas import BRONZE
from strata.sources.warehouse import AuditEntry, Warehouse

CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES = "crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_sales_details"
LAYERS = ("bronze", "silver", "gold")

# How each source writes a customer number, brought to the form in which numbers are compared.
NUMBER = {
    CUSTOMERS: match_key,
    DEMOGRAPHICS: lambda c: match_key(strip_prefix(c, "NAS")),
    LOCATIONS: lambda c: match_key(remove_separator(c, "-")),
}


def inactive_customers(customers: DataFrame, sales: DataFrame, cutoff) -> DataFrame:
    """Ids (``cst_id``) with no record created and no sales line ordered on or after ``cutoff``.

    Takes bronze tables. Missing dates, and order dates that are no calendar
    days, count as no activity.
    """
    cutoff = F.lit(cutoff).cast("date")
    latest = F.max("cst_create_date")
    dormant = (drop_null_keys(customers, ["cst_id"]).groupBy("cst_id").agg(latest.alias("_latest"))
               .filter(F.col("_latest").isNull() | (F.col("_latest") < cutoff)).select("cst_id"))
    buyers = (sales.filter(parse_int_date("sls_order_dt") >= cutoff)
              .select(F.col("sls_cust_id").alias("cst_id")).distinct())
    return dormant.join(buyers, "cst_id", "left_anti")


def _mark(df: DataFrame, key: Column, erased: DataFrame, rows: int, name: str = "_erased") -> DataFrame:
    """Add ``name``, which is not NULL where ``key`` is among the ``rows`` unique values of ``erased``."""
    value = F.col(erased.columns[0])
    return lookup(df, erased, key, value, [value.alias(name)], rows)


def _unmarked(df: DataFrame, *names: str) -> DataFrame:
    for name in names:
        df = df.filter(F.col(name).isNull())
    return df.drop(*names)


def _without_erased_rejects(table: str, rejects: DataFrame, ids: DataFrame, numbers: DataFrame) -> DataFrame:
    """Rejected rows of ``table`` that name no erased customer.

    In customer files any field may do so, as malformed lines have no fixed
    positions. Of sales only the customer's field counts.
    """
    if table not in (*NUMBER, SALES):
        return rejects
    if "record" in rejects.columns:
        text, fields = "record", F.from_json("record", "map<string,string>")
        values, buyer = F.map_values(fields), fields["sls_cust_id"]
    else:
        text, values = "line", F.split(F.regexp_replace("line", r"\r\z", ""), ",")
        buyer = F.try_element_at(values, F.lit(BRONZE[SALES].fieldNames().index("sls_cust_id") + 1))
    erased = ids.select(F.col("cst_id").cast("string").alias("_value"))
    if table == SALES:
        values = F.array(buyer)
    else:
        values = F.transform(values, NUMBER[table])
        erased = erased.union(numbers) if table == CUSTOMERS else numbers.toDF("_value")
    named = (rejects.select(text, F.explode(values).alias("_value")).join(erased, "_value", "left_semi")
             .select(text).distinct())
    return rejects.join(named, text, "left_anti").select(*rejects.columns)


def _sizes(wh: Warehouse) -> dict[tuple[str, str], tuple[int, int]]:
    """Rows of every table of the three layers, and how many sales lines lack a customer."""
    sizes = {}
    for (layer, table), path in wh.current_paths().items():
        if layer in LAYERS:
            df = wh.spark.read.parquet(path)
            blank = df.filter(F.col("sls_cust_id").isNull()).count() if table == SALES else 0
            sizes[layer, table] = df.count(), blank
    return sizes


def erase_inactive_customers(wh: Warehouse, cutoff, as_of=None) -> DataFrame:
    """Delete the personal data of customers inactive since ``cutoff`` from every layer of a loaded warehouse.

    Their CRM records go, and the records without id, demographics and locations
    under their numbers, unless an active customer has the number too. Their
    sales lines stay without a customer id. Silver, gold and any report tables
    are rebuilt, and readers switch to everything together. Superseded versions
    are deleted at once, and rejected rows that name these customers as well.

    Returns one row per table: ``layer``, ``table_name``, ``rows_before``,
    ``rows_after`` and ``rows_blanked``, the sales lines that lost their id.

    Only folders that ``wh`` itself wrote are deleted. The audit row of the erasure
    (layer ``erasure``) is ``incomplete`` where other runs left versions or
    rejects, and names their folders, so that the owner of the storage can delete
    them. Checkpoints of the session may hold customers as well; let Spark clean
    them (``spark.cleaner.referenceTracking.cleanCheckpoints``) or empty their folder.
    """
    as_of, spark = run_time(as_of), wh.spark
    before = _sizes(wh)
    bronze = wh.read_layer("bronze", (CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES))
    customers = bronze[CUSTOMERS]
    wh.start_run()
    with wh.scratch() as scratch:
        # Written once, so that every table is judged by the same customers.
        inactive_customers(customers, bronze[SALES], cutoff).write.parquet(f"{scratch}/ids")
        ids = spark.read.parquet(f"{scratch}/ids")
        n_ids = ids.count()
        (_mark(drop_null_keys(customers, ["cst_id", "cst_key"]), F.col("cst_id"), ids, n_ids)
         .groupBy(match_key("cst_key").alias("number")).agg(F.every(F.col("_erased").isNotNull()).alias("_all"))
         .filter("_all").select("number").write.parquet(f"{scratch}/numbers"))
        numbers = spark.read.parquet(f"{scratch}/numbers")
        n_numbers = numbers.count()

        def erased(table: str) -> DataFrame:
            df = bronze[table]
            if table == SALES:
                kept_id = F.when(F.col("_erased").isNull(), F.col("sls_cust_id"))
                return _mark(df, F.col("sls_cust_id"), ids, n_ids).withColumn("sls_cust_id", kept_id)
            if table == CUSTOMERS:
                number = F.when(F.col("cst_id").isNull(), match_key("cst_key"))
                by_id = _mark(df, F.col("cst_id"), ids, n_ids)
                return _unmarked(_mark(by_id, number, numbers, n_numbers, "_erased_number"),
                                 "_erased", "_erased_number")
            return _unmarked(_mark(df, NUMBER[table]("cid"), numbers, n_numbers), "_erased")

        def load(entry: AuditEntry) -> None:
            name = entry.table_name
            entry.rows_read = before["bronze", name][0]
            entry.path, entry.rows_written = wh.write_version(conform(erased(name), BRONZE[name]), "bronze", name)

        # Before the switch: a repeated run would no longer know whom to look for.
        wh.rewrite_rejects(lambda table, rejects: _without_erased_rejects(table, rejects, ids, numbers))
        with wh.together():
            replaced = [(layer, table) for layer in ("bronze", "silver") for table in bronze]
            replaced += [("gold", "dim_customers"), ("gold", "fact_sales"), *wh.current_paths("reports")]
            left = wh.folders_of_others(replaced)
            load_layer(wh, "bronze", load, tuple(bronze))
            load_silver(wh, as_of)
            build_gold(wh)
            if wh.current_paths("reports"):
                refresh_reports(wh, as_of)
            wh.record([AuditEntry("erasure", "customers", rows_read=n_ids, status="incomplete" if left else "ok",
                                  error=f"left by other runs: {', '.join(left)}" if left else None)])
        wh.remove_superseded(keep=0)
    after = _sizes(wh)
    return spark.createDataFrame(
        [(*table, rows, after[table][0], after[table][1] - blank) for table, (rows, blank) in before.items()],
        "layer string, table_name string, rows_before bigint, rows_after bigint, rows_blanked bigint")
