"""Read the six delivered extract tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.cleanse import conform
from strata.schemas import BRONZE, TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract table, conformed to its declared bronze schema."""
    return conform(spark.read.parquet(table_path(folder, name)), BRONZE[name])


def read_extract_tables(spark: SparkSession, folder: str,
                        names: tuple[str, ...] = TABLES) -> dict[str, DataFrame]:
    """The extract tables of ``folder`` by name (Parquet, one file or folder each)."""
    return {name: read_table(spark, folder, name) for name in names}


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether a table is one file rather than a folder, on whatever file system it lies."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(target).isFile()
