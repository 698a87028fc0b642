"""Warehouse pipelines: bronze load, silver load, gold build, checks and full refresh.

Each step reads only the committed tables of the layer before it and writes
new versions through :class:`strata.sources.warehouse.Warehouse`, so a
failed step leaves the previous tables readable and a plain rerun converges
to the same contents as one uninterrupted run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators import reports
from strata.operators.cleanse import CLEANSERS, conform
from strata.operators.modeling import dim_customers_keyed, dim_products_keyed, fact_sales
from strata.operators.quality import (
    DEFAULT_SUITE, Tables, fits_text_limit, require_valid_raw_dates, run_checks)
from strata.plans.star import build_star, cleanse
from strata.schemas import (
    BRONZE, GOLD_DESCRIPTIONS, TABLE_OF_FILE, TABLES, TEXT_LIMIT, text_columns)
from strata.sources.extracts import loadable_lines, parse_lines, read_file_lines
from strata.sources.warehouse import (
    AUDIT_COLUMNS, AuditEntry, LoadFailed, Stopwatch, Warehouse, matching_paths)

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


def run_time(as_of=None):
    """The run's ``as_of``: the given value, or the current UTC time fixed once per run."""
    if as_of is not None:
        return as_of
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _too_long_reason(table: str):
    reasons = [F.when(F.length(c) > TEXT_LIMIT, F.lit(f"{c} longer than {TEXT_LIMIT} characters"))
               for c in text_columns(BRONZE[table])]
    return F.coalesce(*reasons)


def audit_frame(wh: Warehouse, entries: list[AuditEntry]) -> DataFrame:
    """Audit entries as rows (layer, table_name, counts, status, seconds)."""
    rows = [(e.layer, e.table_name, int(e.rows_read), int(e.rows_written), int(e.rows_rejected),
             e.status, float(e.seconds)) for e in entries]
    return wh.spark.createDataFrame(
        rows, "layer string, table_name string, rows_read bigint, rows_written bigint, "
              "rows_rejected bigint, status string, seconds double")


def _mark_failed(entry: AuditEntry, exc: Exception) -> None:
    """Record a failed step; nothing was committed, so the previous version stays current."""
    entry.status, entry.error, entry.path, entry.rows_written = "failed", str(exc), None, 0


def _finish(layer: str, entries: list[AuditEntry]) -> list[AuditEntry]:
    failed = [e.table_name for e in entries if e.status != "ok"]
    if failed:
        raise LoadFailed(f"{layer} load failed for {', '.join(failed)}", entries)
    return entries


def load_layer(wh: Warehouse, layer: str, load: Callable[[AuditEntry], None],
                names=TABLES, batch_id: int | None = None) -> list[AuditEntry]:
    """Load the tables of a layer side by side and record them in one audit append.

    ``load`` fills in the audit entry of one table. A failed table keeps its
    previous version, the others still load, and :class:`LoadFailed` is raised
    at the end.
    """
    def step(name: str) -> AuditEntry:
        sw = Stopwatch()
        entry = AuditEntry(layer, name, batch_id=batch_id)
        try:
            load(entry)
        except Exception as exc:
            _mark_failed(entry, exc)
        entry.seconds = sw.seconds()
        return entry

    with ThreadPoolExecutor(len(TABLES)) as pool:
        entries = list(pool.map(step, names))
    wh.record(entries)
    for entry in entries:
        if entry.status == "ok":
            wh.publish(layer, entry.table_name, entry.path)
    return _finish(layer, entries)


def load_bronze(wh: Warehouse, tables: dict[str, DataFrame], max_errors: int = 10) -> list[AuditEntry]:
    """Load the six extracts into bronze by full replacement, one audit row per table.

    Rows with text over the declared limit are quarantined with their reason.
    A table with more than ``max_errors`` rejects keeps its previous version;
    the others still load, and :class:`LoadFailed` is raised at the end.
    """
    def load(entry: AuditEntry) -> None:
        name = entry.table_name
        df = conform(tables[name], BRONZE[name])
        fits = fits_text_limit(df, name)
        # Not visible before it is recorded, so the accepted rows can be written first.
        path, written = wh.write_version(df.filter(fits), "bronze", name)
        entry.rows_read = tables[name].count()
        entry.rows_rejected = entry.rows_read - written
        if entry.rows_rejected:
            wh.quarantine(df.filter(~fits).select(
                F.to_json(F.struct(*df.columns)).alias("record"),
                _too_long_reason(name).alias("reason")), "bronze", name)
        if entry.rows_rejected > max_errors:
            entry.status = "failed"
            entry.error = f"{entry.rows_rejected} rejected rows exceed max_errors={max_errors}"
        else:
            entry.path, entry.rows_written = path, written

    return load_layer(wh, "bronze", load)


def _load_lines(wh: Warehouse, lines: dict[str, DataFrame], max_errors: int,
                batch_id: int | None = None) -> list[AuditEntry]:
    """Load each table's lines into bronze.

    Rejected lines are quarantined with their reason; a table with more than
    ``max_errors`` of them keeps its previous version.
    """
    def load(entry: AuditEntry) -> None:
        name = entry.table_name
        rows = parse_lines(lines[name], name)
        accepted = (rows.filter(F.col("reason").isNull())
                    .select(*[f.name for f in BRONZE[name].fields]))
        # Not visible before it is recorded, so lines are parsed again only where some were rejected.
        path, written = wh.write_version(accepted, "bronze", name)
        entry.rows_read = loadable_lines(lines[name], name).count()
        entry.rows_rejected = entry.rows_read - written
        if entry.rows_rejected:
            wh.quarantine(rows.filter(F.col("reason").isNotNull()).select(
                "batch_id", "file_name", "line_no", "line", "reason"), "bronze", name)
        if entry.rows_rejected > max_errors:
            entry.status = "failed"
            entry.error = f"{entry.rows_rejected} rejected lines exceed max_errors={max_errors}"
        else:
            entry.path, entry.rows_written = path, written

    return load_layer(wh, "bronze", load, tuple(lines), batch_id)


def load_bronze_from_extracts(wh: Warehouse, lines: DataFrame, batch_id: int, max_errors: int = 10,
                              names=TABLES) -> list[AuditEntry]:
    """Load one delivery of CSV files, held as raw lines, into bronze (``names``: all six tables).

    Malformed lines are quarantined with file, line number and reason; a file
    with more than ``max_errors`` rejects keeps its table's previous version.
    """
    batch = lines.filter(F.col("batch_id") == F.lit(batch_id))
    return _load_lines(wh, {name: batch for name in names}, max_errors, batch_id)


def load_bronze_from_files(wh: Warehouse, folder: str, max_errors: int = 10,
                           batch_id: int | None = None) -> list[AuditEntry]:
    """Load the delivered CSV files in ``folder`` (``cust_info.csv``, …) into bronze, each as a whole table.

    A missing file leaves its table alone. Malformed lines are treated as in
    :func:`load_bronze_from_extracts`; ``batch_id`` names the delivery in the
    audit and in the quarantine.
    """
    delivered = {path.rsplit("/", 1)[-1]: path for path in matching_paths(wh.spark, f"{folder.rstrip('/')}/*.csv")}
    lines = {table: read_file_lines(wh.spark, delivered[name], batch_id)
             for name, table in TABLE_OF_FILE.items() if name in delivered}
    return _load_lines(wh, lines, max_errors, batch_id)


def load_silver(wh: Warehouse, as_of=None, strict_dates: bool = False) -> list[AuditEntry]:
    """Rebuild the six silver tables from committed bronze, stamped with one ``as_of``.

    The steps are independent: a failed one keeps its previous table, the
    others still load, and :class:`LoadFailed` is raised at the end. With
    ``strict_dates``, sales fail when an eight-digit date isn't in the calendar;
    otherwise such dates become NULL.
    """
    as_of = run_time(as_of)
    paths = wh.current_paths("bronze")

    def load(entry: AuditEntry) -> None:
        name = entry.table_name
        source = paths.get(("bronze", name))
        if source is None:
            raise LookupError(f"bronze.{name} has no committed version")
        bronze = wh.spark.read.parquet(source)
        entry.rows_read = wh.row_count(source)
        if strict_dates and name == "crm_sales_details":
            require_valid_raw_dates(bronze)
        entry.path, entry.rows_written = wh.write_version(CLEANSERS[name](bronze, as_of), "silver", name)

    return load_layer(wh, "silver", load)


def build_gold(wh: Warehouse) -> list[AuditEntry]:
    """Materialise both dimensions and the fact from committed silver.

    Dimension keys are fixed once by writing the dimensions; the fact looks
    them up from those written versions. The three versions are committed by
    one audit append, so readers switch to all three together or to none.
    """
    sw = Stopwatch()
    sources = {"dim_customers": "crm_cust_info", "dim_products": "crm_prd_info",
               "fact_sales": "crm_sales_details"}
    entries = {t: AuditEntry("gold", t) for t in GOLD_TABLES}
    try:
        paths = wh.current_paths("silver")
        silver = {}
        for name in TABLES:
            if ("silver", name) not in paths:
                raise LookupError(f"silver.{name} has no committed version")
            silver[name] = wh.spark.read.parquet(paths[("silver", name)])
        for table, source in sources.items():
            entries[table].rows_read = wh.row_count(paths[("silver", source)])
        builders = {
            "dim_customers": lambda: dim_customers_keyed(
                silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
            "dim_products": lambda: dim_products_keyed(
                silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        }
        for table, build in builders.items():
            step = Stopwatch()
            e = entries[table]
            e.path, e.rows_written = wh.write_version(build().df, "gold", table)
            e.seconds = step.seconds()
        step = Stopwatch()
        dc = wh.spark.read.parquet(entries["dim_customers"].path)
        dp = wh.spark.read.parquet(entries["dim_products"].path)
        fact = fact_sales(silver["crm_sales_details"], dp, dc,
                          products_rows=entries["dim_products"].rows_written,
                          customers_rows=entries["dim_customers"].rows_written)
        e = entries["fact_sales"]
        e.path, e.rows_written = wh.write_version(fact, "gold", "fact_sales")
        e.seconds = step.seconds()
    except Exception as exc:
        for e in entries.values():
            _mark_failed(e, exc)
            e.seconds = sw.seconds()
    wh.record(list(entries.values()))
    if all(e.status == "ok" for e in entries.values()):
        for t, e in entries.items():
            wh.publish("gold", t, e.path, GOLD_DESCRIPTIONS[t])
    return _finish("gold", list(entries.values()))


def layer_tables(wh: Warehouse, as_of) -> Tables:
    return Tables(wh.read_layer("bronze", TABLES), wh.read_layer("silver", TABLES),
                  wh.read_layer("gold", GOLD_TABLES), as_of)


def run_quality_checks(wh: Warehouse, as_of=None, suite=DEFAULT_SUITE) -> DataFrame:
    """Run the check suite over the committed layers and store its summary as a table."""
    as_of = run_time(as_of)
    summary = run_checks(layer_tables(wh, as_of), suite)
    path = f"{wh.check_results_path}/run={wh.run_id}"
    summary.coalesce(1).write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def refresh_warehouse(wh: Warehouse, tables: dict[str, DataFrame], as_of=None,
                      max_errors: int = 10, strict_dates: bool = False) -> list[AuditEntry]:
    """Extracts to bronze, silver and gold, then the check suite, as one run.

    Each layer reads only its predecessor's tables of this run. Readers keep the
    last good tables until one audit append makes all new ones current. On
    failure that never happens, and :class:`LoadFailed` carries the audit rows.
    """
    as_of = run_time(as_of)
    wh.start_run()
    entries: list[AuditEntry] = []
    steps = (lambda: load_bronze(wh, tables, max_errors),
             lambda: load_silver(wh, as_of, strict_dates),
             lambda: build_gold(wh))
    with wh.together():
        for step in steps:
            try:
                entries += step()
            except LoadFailed as failure:
                raise LoadFailed(str(failure), entries + failure.entries) from failure
        run_quality_checks(wh, as_of)
    return entries


def refresh_reports(wh: Warehouse, as_of=None) -> list[AuditEntry]:
    """Write the six report tables from the committed star schema; readers switch to all of them together.

    The gold tables are read as they were built, with the row counts known from
    their files, and not built again for any report. Both customer reports take
    the same totals, so the sales are brought together by customer once.
    """
    as_of = run_time(as_of)
    paths = wh.current_paths("gold")
    gold = wh.read_layer("gold", GOLD_TABLES)
    fact, customers, products = gold["fact_sales"], gold["dim_customers"], gold["dim_products"]
    n_customers, n_products = (wh.row_count(paths["gold", t]) for t in ("dim_customers", "dim_products"))

    def written(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return wh.spark.read.parquet(path)

    builders = {
        "customer_behavior": lambda: reports.customer_behavior(fact, customers, as_of, n_customers, totals.result()),
        "customer_report": lambda: reports.customer_report(fact, customers, as_of, n_customers, totals.result()),
        "product_performance": lambda: reports.product_performance(fact, products, n_products),
        "product_report": lambda: reports.product_report(fact, products, as_of, n_products),
        "sales_trends": lambda: reports.sales_trends(fact, "month"),
        "yearly_product_performance": lambda: reports.yearly_product_performance(fact, products, n_products),
    }

    def load(entry: AuditEntry) -> None:
        entry.path, entry.rows_written = wh.write_version(builders[entry.table_name](), "reports", entry.table_name)

    with wh.scratch() as scratch, ThreadPoolExecutor(1) as pool, wh.together():
        totals = pool.submit(written, reports.customer_totals(fact), scratch)
        return load_layer(wh, "reports", load, tuple(builders))


def report_totals(wh: Warehouse) -> DataFrame:
    """Rows and total sales of every committed report table."""
    parts = [wh.spark.read.parquet(path).agg(
        F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("long").alias("total_sales"))
        for (_, name), path in sorted(wh.current_paths("reports").items())]
    return reduce(DataFrame.unionByName, parts)


def load_history(wh: Warehouse) -> DataFrame:
    """Every load in the audit by run, and whether it left the same contents as the run before.

    Needs a warehouse that keeps ``fingerprints``. The first load of a table has
    nothing to be compared with (NULL).
    """
    runs = Window.partitionBy("layer", "table_name").orderBy("run_id")
    return wh.audit().select(
        F.row_number().over(runs).alias("run_no"), *AUDIT_COLUMNS,
        (F.col("fingerprint") == F.lag("fingerprint").over(runs)).alias("same_as_previous"))


# The type that a column's values are counted in, where that is not text.
_COUNTED_AS = {"int": "bigint", "bigint": "bigint", "date": "date", "timestamp_ntz": "timestamp_ntz"}


def profile_columns(wh: Warehouse) -> DataFrame:
    """Profile every column of the committed layers and store the profile as a table.

    One row per column: ``rows``, ``null_rows``, ``distinct_values`` and
    ``top_rows``, the rows that hold its most frequent value. All counts are
    exact. Values are counted per column before anything is summed up, so a
    value that most rows share is no burden to any task. Numbers, dates and
    times are compared as they are, and only other values as text.
    """
    columns, cells = [], {}
    for (layer, table), path in sorted(wh.current_paths().items()):
        if layer not in ("bronze", "silver", "gold"):
            continue
        df, rows = wh.spark.read.parquet(path), wh.row_count(path)
        values = {}
        for name, dtype in df.dtypes:
            kind = _COUNTED_AS.get(dtype, "string")
            values.setdefault(kind, []).append(
                F.struct(F.lit(len(columns)).alias("no"), F.col(name).cast(kind).alias("value")))
            columns.append((len(columns), layer, table, name, rows))
        for kind, found in values.items():
            cells.setdefault(kind, []).append(df.select(F.inline(F.array(*found))))
    filled = F.when(F.col("value").isNotNull(), F.col("n"))
    profile = reduce(DataFrame.unionByName, [
        reduce(DataFrame.unionByName, same_kind).groupBy("no", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("no").agg(F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
                           F.count(filled).alias("distinct_values"), F.max(filled).alias("top_rows"))
        for same_kind in cells.values()])
    names = wh.spark.createDataFrame(
        columns, "no int, layer string, table_name string, column_name string, rows bigint")
    found = names.join(F.broadcast(profile), "no", "left").select(
        "layer", "table_name", "column_name", "rows",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("null_rows", "distinct_values", "top_rows")])
    wh.refresh_table(found.coalesce(1), "profiles", "columns")
    return wh.read("profiles", "columns")


def published_row_counts(wh: Warehouse) -> DataFrame:
    """Rows of every committed table: layer, table_name, rows."""
    order = {"bronze": 0, "silver": 1, "gold": 2}
    rows = [(layer, table, wh.row_count(path))
            for (layer, table), path in sorted(wh.current_paths().items(),
                                               key=lambda kv: (order.get(kv[0][0], 3), kv[0][1]))]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def publish_model(wh: Warehouse) -> DataFrame:
    """Expose every committed table as ``layer.table`` and describe the gold columns.

    Returns one row per published gold column: relation, column_name,
    data_type, position.
    """
    wh.ensure_namespaces()
    paths = wh.current_paths()
    for (layer, table), path in paths.items():
        wh.publish(layer, table, path, GOLD_DESCRIPTIONS.get(table) if layer == "gold" else None)
    rows = []
    for relation in GOLD_TABLES:
        for position, col in enumerate(wh.spark.catalog.listColumns(f"gold.{relation}"), start=1):
            rows.append((relation, col.name, col.dataType, position))
    return wh.spark.createDataFrame(
        rows, "relation string, column_name string, data_type string, position int")


def layer_row_counts(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Rows per table in every layer, computed without writing anything.

    Bronze keeps rows whose text fits the declared limit; silver is the
    cleansing of bronze; gold the star schema built from silver.
    """
    bronze = {n: conform(df, BRONZE[n]).filter(fits_text_limit(df, n)) for n, df in tables.items()}
    s = build_star(cleanse(bronze, as_of))
    parts = []
    for layer, frames in (("bronze", bronze), ("silver", s.silver)):
        for name in TABLES:
            parts.append(frames[name].agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                 "rows"))
    parts.append(s.fact_sales.agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("gold").alias("layer"), F.lit("fact_sales").alias("table_name"),
                         "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    dims = s.silver["crm_cust_info"].sparkSession.createDataFrame(
        [("gold", "dim_customers", s.customers_rows), ("gold", "dim_products", s.products_rows)],
        "layer string, table_name string, rows bigint")
    return out.unionByName(dims)
