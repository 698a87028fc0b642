"""Helpers shared by the corpus operators."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

# Whether Spark deletes a query's shuffle files as soon as it ends.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_TEXTS = 1000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, UPPER.lower())


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_batches(spark: SparkSession) -> None:
    """Let texts reach Python in batches of few rows, as a task holds a batch in memory several times.

    The session's own batch size counts if it differs from Spark's default,
    which is meant for short rows.
    """
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, str(BATCH_TEXTS))


def text_udf(function: Callable, returns: str) -> Callable[..., Column]:
    """An Arrow UDF over whole texts, which reach Python in small batches."""
    small_batches(SparkSession.active())
    return F.arrow_udf(function, returns)


def without(docs: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in the only column of ``ids``; NULL ids stay."""
    name = unused_name(docs, "dropped_id")
    return docs.join(ids.toDF(name), column(id_column) == column(name), "left_anti")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files instead of computing ``df`` again, and a lost
    executor loses none of them. The shuffles behind it are deleted at once, the
    folder when Python exits.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP_SETTING, None)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_SETTING)
        else:
            spark.conf.set(CLEANUP_SETTING, before)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`staged` wrote, if the session still runs."""
    context = spark.sparkContext
    if context._jsc is None:
        return
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
