"""Versioned table storage with an append-only load audit.

Every write goes to a new folder ``<root>/<layer>/<table>/run=<run id>-<suffix>``; a
table's current version is the newest folder recorded as ``ok`` in the
audit table. A failed or interrupted write is therefore never visible:
readers keep the previous version until the audit append that commits the
new one. Several tables committed in one audit append switch together.
Catalog views (``bronze.x``, ``silver.x``, ``gold.x``) look the current version
up in the audit table whenever they are queried, so the same append switches
them all; their definitions never change. All I/O goes through Spark, so any
shared file system works.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("path", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    # The delivery that a load took its rows from, if it took them from one.
    T.StructField("batch_id", T.LongType()),
    # Of a table's full contents, whatever the order of rows, if asked for.
    T.StructField("fingerprint", T.StringType()),
])

AUDIT_COLUMNS = ["layer", "table_name", "rows_read", "rows_written", "rows_rejected",
                 "status", "seconds"]


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class AuditEntry:
    layer: str
    table_name: str
    rows_read: int = 0
    rows_written: int = 0
    rows_rejected: int = 0
    status: str = "ok"
    seconds: float = 0.0
    path: str | None = None
    error: str | None = None
    batch_id: int | None = None


class LoadFailed(RuntimeError):
    """A load step failed; earlier versions stay current. ``entries`` holds the audit rows."""

    def __init__(self, message: str, entries: list[AuditEntry]):
        super().__init__(message)
        self.entries = entries


@dataclass
class Warehouse:
    """Bronze, silver and gold tables under one shared root folder."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=new_run_id)
    # Whether commits also point the session's catalog views at this warehouse.
    in_catalog: bool = True
    # Whether the audit also keeps a fingerprint of each new version's contents.
    fingerprints: bool = False
    # Superseded versions of a table that stay for readers who have just opened them.
    keep_versions: int = 1
    _written: list[tuple[str, str, str]] = field(default_factory=list, repr=False)
    _rejected: list[tuple[str, str]] = field(default_factory=list, repr=False)
    _held: list[AuditEntry] | None = field(default=None, repr=False)
    _views: list[tuple] = field(default_factory=list, repr=False)

    # ------------------------------------------------------------------ paths
    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def audit_path(self) -> str:
        return self._path("_audit")

    @property
    def quarantine_path(self) -> str:
        return self._path("_quarantine")

    @property
    def check_results_path(self) -> str:
        return self._path("_check_results")

    def version_path(self, layer: str, table: str) -> str:
        """A folder no other write uses, so a new version never touches a committed one."""
        return self._path(layer, table, f"run={self.run_id}-{uuid.uuid4().hex[:8]}")

    def start_run(self) -> str:
        """Begin a new run: later writes go to fresh version folders."""
        self.run_id = new_run_id()
        return self.run_id

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit everything recorded inside with one audit append at the end.

        Until then only this object reads the new tables. If the block raises,
        readers never get any of them. Superseded versions are removed afterwards.
        A block inside another one commits with it.
        """
        if self._held is not None:
            yield
            return
        self._held, self._views = [], []
        complete = False
        try:
            yield
            complete = True
        finally:
            held, views = self._held, self._views
            self._held, self._views = None, []
            if not complete:
                held = [replace(e, status="withdrawn", path=None) if e.status == "ok" else e
                        for e in held]
            if held:
                self.record(held)
            if complete:
                for view in views:
                    self.publish(*view)
                self.remove_superseded()

    def remove_superseded(self, keep: int | None = None) -> None:
        """Delete versions that this object wrote and that newer commits have replaced.

        The current version and the ``keep`` (by default ``keep_versions``) before
        it stay, so storage stays level over repeated loads. Versions of other runs
        are left alone.
        """
        keep = self.keep_versions if keep is None else keep
        committed = (self.audit().filter((F.col("status") == "ok") & F.col("path").isNotNull())
                     .select("path", "layer", "table_name", "recorded_at").collect())
        newest: dict[tuple[str, str], list[str]] = {}
        for row in sorted(committed, key=lambda r: r["recorded_at"], reverse=True):
            newest.setdefault((row["layer"], row["table_name"]), []).append(row["path"])
        stay = []
        for layer, table, path in self._written:
            if path in newest.get((layer, table), [path])[:1 + keep]:
                stay.append((layer, table, path))
            else:
                delete_folder(self.spark, path)
        self._written = stay

    def folders_of_others(self, tables: Iterable[tuple[str, str]]) -> list[str]:
        """Versions and rejects of ``tables`` (layer, name) that other objects wrote, which this one never deletes."""
        own = {_last_two(path) for _, _, path in self._written} | {_last_two(path) for _, path in self._rejected}
        patterns = []
        for layer, table in tables:
            patterns.append(self._path(layer, table, "run=*"))
            patterns.append(self._path("_quarantine", f"layer={layer}", f"table_name={table}", "run=*", "load=*"))
        return [path for pattern in patterns for path in matching_paths(self.spark, pattern)
                if _last_two(path) not in own]

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """A new shared folder for intermediate tables, deleted when the block ends."""
        path = self._path("_scratch", uuid.uuid4().hex)
        try:
            yield path
        finally:
            delete_folder(self.spark, path)

    # ------------------------------------------------------------------ writes
    def write_version(self, df: DataFrame, layer: str, table: str) -> tuple[str, int]:
        """Write ``df`` as a new, not yet visible version; return its path and row count.

        Rows are counted from the committed files, so retried tasks never
        distort the count.
        """
        path = self.version_path(layer, table)
        self._written.append((layer, table, path))
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return path, self.row_count(path)

    def record(self, entries: list[AuditEntry]) -> None:
        """Append audit rows in one write; ``ok`` rows with a path commit those versions."""
        if self._held is not None:
            self._held += entries
            return
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(self.run_id, e.layer, e.table_name, int(e.rows_read), int(e.rows_written),
                 int(e.rows_rejected), e.status, float(e.seconds), e.path, e.error, now, e.batch_id,
                 contents_fingerprint(self.spark.read.parquet(e.path))
                 if self.fingerprints and e.path else None)
                for e in entries]
        (self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.audit_path))

    def refresh_table(self, df: DataFrame, layer: str, table: str,
                      descriptions: dict[str, str] | None = None) -> AuditEntry:
        """Replace a table's whole contents: write a new version, commit it, repoint its view.

        If the write fails, the failure is recorded, the previous version stays
        current and the error is raised.
        """
        sw = Stopwatch()
        entry = AuditEntry(layer, table)
        try:
            entry.path, entry.rows_written = self.write_version(df, layer, table)
            entry.rows_read = entry.rows_written
        except Exception as exc:
            entry.status, entry.error, entry.path = "failed", str(exc), None
            entry.seconds = sw.seconds()
            self.record([entry])
            raise
        entry.seconds = sw.seconds()
        self.record([entry])
        self.publish(layer, table, entry.path, descriptions)
        return entry

    def quarantine(self, rejects: DataFrame, layer: str, table: str, load: str | None = None) -> int:
        """Store rejected rows (their text and ``reason``) and return how many.

        A repeated ``load`` of a run replaces what it stored before.
        """
        path = self._path("_quarantine", f"layer={layer}", f"table_name={table}",
                          f"run={self.run_id}", f"load={load or uuid.uuid4().hex[:8]}")
        rejects.write.mode("overwrite").parquet(path)
        if (table, path) not in self._rejected:
            self._rejected.append((table, path))
        return self.row_count(path)

    def rewrite_rejects(self, keep: Callable[[str, DataFrame], DataFrame]) -> None:
        """Reduce the rejects that this object stored to those that ``keep(table, rejects)`` returns."""
        for i, (table, path) in enumerate(self._rejected):
            rejects = self.spark.read.parquet(path)
            kept = keep(table, rejects)
            if kept is rejects:
                continue
            # Beside the old folder, so the rows keep the run that they were rejected in.
            new_path = f"{path}-{uuid.uuid4().hex[:8]}"
            kept.write.parquet(new_path)
            self._rejected[i] = (table, new_path)
            delete_folder(self.spark, path)

    # ------------------------------------------------------------------ reads
    def audit(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
        except AnalysisException:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)

    def current_paths(self, layer: str | None = None) -> dict[tuple[str, str], str]:
        """Path of the committed version of every table (the audit table is small)."""
        committed = self.audit().filter((F.col("status") == "ok") & F.col("path").isNotNull())
        if layer:
            committed = committed.filter(F.col("layer") == layer)
        latest = (committed.groupBy("layer", "table_name")
                  .agg(F.max_by("path", F.struct("recorded_at", "run_id")).alias("path")))
        paths = {(r["layer"], r["table_name"]): r["path"] for r in latest.collect()}
        for entry in self._held or ():
            if entry.status == "ok" and entry.path and layer in (None, entry.layer):
                paths[entry.layer, entry.table_name] = entry.path
        return paths

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_paths(layer).get((layer, table))
        if path is None:
            raise LookupError(f"{layer}.{table} has no committed version")
        return self.spark.read.parquet(path)

    def read_layer(self, layer: str, tables) -> dict[str, DataFrame]:
        paths = self.current_paths(layer)
        out = {}
        for table in tables:
            if (layer, table) not in paths:
                raise LookupError(f"{layer}.{table} has no committed version")
            out[table] = self.spark.read.parquet(paths[(layer, table)])
        return out

    def row_count(self, path: str) -> int:
        """Rows of a written version (answered from Parquet footers)."""
        return self.spark.read.parquet(path).count()

    # ------------------------------------------------------------------ catalog
    def ensure_namespaces(self, layers=("bronze", "silver", "gold")) -> None:
        for layer in layers:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} "
                           f"LOCATION '{self._path('_catalog', layer + '.db')}'")

    def publish(self, layer: str, table: str, path: str,
                descriptions: dict[str, str] | None = None) -> None:
        """Create the catalog view ``layer.table``, which shows the version that is current when it is read.

        ``path`` is any committed version and gives the columns.
        """
        if not self.in_catalog:
            return
        if self._held is not None:
            self._views.append((layer, table, path, descriptions))
            return
        self.ensure_namespaces((layer,))
        names = [f"`{c}`" for c in self.spark.read.parquet(path).columns]
        notes = [(descriptions or {}).get(c.strip("`"), "").replace("'", "''") for c in names]
        columns = ", ".join(f"{c} COMMENT '{note}'" if note else c for c, note in zip(names, notes))
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {layer}.{table} ({columns}) AS
            SELECT {', '.join(names)} FROM parquet.`{self._path(layer, table)}`
            WHERE run = (SELECT substring_index(max_by(path, struct(recorded_at, run_id)), '/run=', -1)
                         FROM parquet.`{self.audit_path}`
                         WHERE status = 'ok' AND path IS NOT NULL
                           AND layer = '{layer}' AND table_name = '{table}')""")


def rows_fingerprint(columns: list[str]) -> Column:
    """An aggregate that is the same for the same rows, repeats counted, in any order.

    Two 64-bit hashes of every row are summed, so it reduces before a shuffle.
    """
    cells = [cell for c in columns for cell in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")) for seed in (1, 2)]
    return F.concat_ws("/", F.count(F.lit(1)), *[F.coalesce(s.cast("string"), F.lit("None")) for s in sums])


def contents_fingerprint(df: DataFrame) -> str:
    """The fingerprint of all rows of a table, from one pass."""
    return df.agg(rows_fingerprint(df.columns)).first()[0]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, on whatever file system they lie."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(target)
    return [status.getPath().toString() for status in found or ()]


def _last_two(path: str) -> str:
    return "/".join(path.rstrip("/").split("/")[-2:])


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder written by this process, on whatever file system it lies."""
    context = spark.sparkContext
    if context._jsc is not None:
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


class Stopwatch:
    def __init__(self):
        self.start = time.perf_counter()

    def seconds(self) -> float:
        return round(time.perf_counter() - self.start, 3)
