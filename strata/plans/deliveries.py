"""A series of file deliveries, loaded one after the other into one lasting warehouse.

Deliveries arrive as raw lines (``batch_id``, ``file_name``, ``line_no``, ``line``)
and are numbered in the order in which they count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import strict_int_date_invalid
from strata.operators.cleanse import clean_sales
from strata.operators.quality import RAW_DATE_COLUMNS
from strata.plans.warehouse import (
    load_layer, build_gold, load_bronze_from_extracts, load_bronze_from_files, load_silver, run_time)
from strata.schemas import BRONZE, FILE_NAMES, TABLE_OF_FILE
from strata.sources.extracts import parse_lines, read_extract
from strata.sources.warehouse import AuditEntry, LoadFailed, Stopwatch, Warehouse, rows_fingerprint

SALES = "crm_sales_details"


def delivered_tables(lines: DataFrame) -> dict[int, list[str]]:
    """The tables that each delivery has a file for, deliveries in order."""
    found = lines.select("batch_id", "file_name").distinct().collect()
    out: dict[int, list[str]] = {}
    for batch_id, file_name in sorted(map(tuple, found)):
        if file_name in TABLE_OF_FILE:
            out.setdefault(batch_id, []).append(TABLE_OF_FILE[file_name])
    return out


def newest_records(rows: DataFrame, key: str) -> DataFrame:
    """Of every non-NULL ``key``, all rows of the latest delivery that has it; rows without one stay.

    The latest delivery per key is found by an aggregate that reduces before its
    shuffle, and rows without a key take no part in the join.
    """
    keyed = rows.filter(F.col(key).isNotNull())
    latest = keyed.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return (keyed.join(latest, [key, "batch_id"]).select(*rows.columns)
            .unionByName(rows.filter(F.col(key).isNull())))


def merge_deliveries(wh: Warehouse, lines: DataFrame) -> list[AuditEntry]:
    """Merge all deliveries of ``lines`` into the six bronze tables, newer records replacing older ones.

    A record is everything a delivery holds under one key, a table's first
    column: a corrected order replaces the whole order. What the tables hold
    already counts as older. Rejected lines are quarantined and never fail a
    file. Merging deliveries one by one, in order, or all at once ends alike.
    """
    paths = wh.current_paths("bronze")

    def load(entry: AuditEntry) -> None:
        name = entry.table_name
        columns = BRONZE[name].fieldNames()
        key = columns[0]
        rejects = (parse_lines(lines, name).filter(F.col("reason").isNotNull())
                   .select("batch_id", "file_name", "line_no", "line", "reason"))
        entry.rows_rejected = wh.quarantine(rejects, "bronze", name)
        accepted = read_extract(lines, name)
        merged = newest_records(accepted, key).select(*columns)
        if ("bronze", name) in paths:
            old = wh.spark.read.parquet(paths["bronze", name])
            replaced = accepted.select(key).distinct()
            merged = (merged.unionByName(old.filter(F.col(key).isNull()))
                      .unionByName(old.filter(F.col(key).isNotNull()).join(replaced, key, "left_anti")
                                   .select(*columns)))
        entry.path, entry.rows_written = wh.write_version(merged, "bronze", name)
        entry.rows_read = entry.rows_rejected + accepted.count()

    return load_layer(wh, "bronze", load)


def refresh_from_deliveries(wh: Warehouse, lines: DataFrame, as_of=None) -> list[AuditEntry]:
    """Merge deliveries into bronze and rebuild silver and gold; readers switch to all tables together."""
    wh.start_run()
    with wh.together():
        return merge_deliveries(wh, lines) + load_silver(wh, run_time(as_of)) + build_gold(wh)


def changed_records(lines: DataFrame) -> DataFrame:
    """Every record that a delivery brought new or changed, so that later jobs can leave out the rest.

    A record is all a delivery's accepted rows of a table under one key, the
    table's first column; rows without a key and rejected lines are left out. It
    is compared with the same record of the latest earlier delivery that has it,
    whatever the order of its rows: ``batch_id``, ``table_name``, ``record_key``,
    ``change`` (``new`` or ``changed``) and ``previous_batch_id``.
    """
    records = []
    for table, schema in BRONZE.items():
        columns = schema.fieldNames()
        key = F.col(columns[0])
        records.append(read_extract(lines, table).filter(key.isNotNull())
                       .groupBy("batch_id", F.lit(table).alias("table_name"), key.cast("string").alias("record_key"))
                       .agg(rows_fingerprint(columns).alias("contents")))
    # One row per delivery that has the record, however many rows it holds.
    deliveries = Window.partitionBy("table_name", "record_key").orderBy("batch_id")
    compared = reduce(DataFrame.unionByName, records).withColumns({
        "previous_batch_id": F.lag("batch_id").over(deliveries), "before": F.lag("contents").over(deliveries)})
    change = (F.when(F.col("previous_batch_id").isNull(), "new")
              .when(F.col("contents") != F.col("before"), "changed"))
    return (compared.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("batch_id", "table_name", "record_key", "change", "previous_batch_id"))


def load_each_delivery(wh: Warehouse, lines: DataFrame, max_errors: int = 10) -> None:
    """Replace bronze tables by each delivery's files in turn; failed files leave their tables alone.

    Failures are in the audit, where :func:`load_failures` finds them. The lines
    are first laid out by delivery and file, so that every load reads only its own.
    """
    with wh.scratch() as scratch:
        lines.write.partitionBy("batch_id", "file_name").parquet(scratch)
        lines = wh.spark.read.schema(lines.schema).parquet(scratch)
        for batch_id, names in delivered_tables(lines).items():
            wh.start_run()
            try:
                load_bronze_from_extracts(wh, lines, batch_id, max_errors, names)
            except LoadFailed:
                pass  # recorded in the audit; the next delivery may load
            wh.remove_superseded()


def load_file_deliveries(wh: Warehouse, folders: dict[int, str], max_errors: int = 10) -> DataFrame:
    """Replace bronze tables by the CSV files of each delivery's folder in turn, deliveries in order.

    One row per file: its audit figures, and ``live_rows``, what readers of the
    table find after that delivery.
    """
    report = []
    for batch_id, folder in sorted(folders.items()):
        wh.start_run()
        try:
            entries = load_bronze_from_files(wh, folder, max_errors, batch_id)
        except LoadFailed as failure:
            entries = failure.entries
        live = wh.current_paths("bronze")
        for e in entries:
            path = live.get(("bronze", e.table_name))
            report.append((batch_id, e.table_name, e.rows_read, e.rows_written, e.rows_rejected, e.status,
                           wh.row_count(path) if path else 0))
        wh.remove_superseded()
    return wh.spark.createDataFrame(
        report, "batch_id bigint, table_name string, rows_read bigint, rows_written bigint, "
                "rows_rejected bigint, status string, live_rows bigint")


def load_failures(wh: Warehouse) -> DataFrame:
    """Failed loads of deliveries, from the audit alone: what went wrong and which rows readers kept.

    ``kept_batch_id`` is the delivery that the table's last good load came from,
    NULL if there was none.
    """
    before = (Window.partitionBy("table_name").orderBy("recorded_at", "batch_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    loads = wh.audit().filter((F.col("layer") == "bronze") & F.col("batch_id").isNotNull())
    kept = F.last(F.when(F.col("status") == "ok", F.col("batch_id")), ignorenulls=True).over(before)
    return (loads.withColumn("kept_batch_id", kept).filter(F.col("status") == "failed")
            .select("batch_id", "table_name", "rows_read", "rows_rejected", "error", "kept_batch_id"))


def load_sales_strictly(wh: Warehouse, lines: DataFrame, as_of=None) -> DataFrame:
    """Replace silver sales by each delivery in turn, but refuse those with an impossible date.

    One row per delivery with a sales file: ``batch_id``, ``rows_accepted``,
    ``impossible_dates``, ``status``, and what readers find afterwards:
    ``live_batch_id`` and the sum of its sales, ``live_sales``.
    """
    as_of, report = run_time(as_of), []
    live_batch, live_sales = None, 0
    sales_lines = lines.filter(F.col("file_name") == FILE_NAMES[SALES])
    with wh.scratch() as scratch:
        # Every line is parsed once, and each delivery reads only its own rows.
        parsed = read_extract(sales_lines, SALES)
        parsed.write.partitionBy("batch_id").parquet(scratch)
        parsed = wh.spark.read.schema(parsed.schema).parquet(scratch)
        for batch_id in delivered_tables(sales_lines):
            wh.start_run()
            watch = Stopwatch()
            accepted = parsed.filter(F.col("batch_id") == batch_id)
            impossible = sum((F.coalesce(strict_int_date_invalid(F.col(c)), F.lit(False)).cast("long")
                              for c in RAW_DATE_COLUMNS), F.lit(0))
            rows, dates = accepted.agg(F.count(F.lit(1)), F.coalesce(F.sum(impossible), F.lit(0))).first()
            entry = AuditEntry("silver", SALES, rows_read=rows, batch_id=batch_id)
            if dates:
                entry.status, entry.error = "failed", f"{dates} dates are not in the calendar"
            else:
                entry.path, entry.rows_written = wh.write_version(clean_sales(accepted, as_of), "silver", SALES)
            entry.seconds = watch.seconds()
            wh.record([entry])
            if entry.status == "ok":
                wh.publish("silver", SALES, entry.path)
                live_batch = batch_id
                live_sales = wh.read("silver", SALES).agg(F.sum(F.col("sls_sales").cast("long"))).first()[0] or 0
                wh.remove_superseded()
            report.append((batch_id, rows, dates, entry.status, live_batch, live_sales))
    return wh.spark.createDataFrame(
        report, "batch_id bigint, rows_accepted bigint, impossible_dates bigint, status string, "
                "live_batch_id bigint, live_sales bigint")
