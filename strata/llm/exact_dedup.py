"""Exact duplicates by content sort.

Documents are range-partitioned on their normalised text by splitters that
Spark samples, sorted on disk where memory runs out, and compared in full with
their neighbours; of equal texts, the document with the largest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import ascii_lower, column, shuffle_partitions, staged, without

# Characters of the text that lead the sort order. Longer common openings are
# ordered by a hash of the whole text, so that splitters stay short and no
# popular first line gathers in one task.
LEADING_CHARS = 32


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: which document stays for its text.

    Texts are equal when identical after lower-casing A-Z; NULL counts as the
    empty text. Columns: ``doc_id``, ``keep_id`` (largest id of the equal
    texts), ``group_size`` (rows with that text), ``kept``, ``text_sha256``.
    Of rows that repeat the largest id, one is kept. A NULL id stays only if
    the text has no other id. An empty table gives no rows.

    A text held by more rows than an average partition is sorted in slices,
    whose winners are compared afterwards, so no group of copies gathers in
    one task.
    """
    spark = docs.sparkSession
    rows = docs.select(column(id_column).alias("doc_id"),
                       F.coalesce(column(text_column), F.lit("")).alias("raw"))
    # Texts equal after lower-casing A-Z are equal after full lower-casing too.
    rows = rows.withColumn("hash", F.xxhash64(F.lower("raw")))
    slice_rows = max(1, docs.count() // shuffle_partitions(spark))
    # At most one hot text per partition exists, which bounds the broadcast.
    hot = (rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > slice_rows)
           .select("hash", F.ceil(F.col("n") / slice_rows).alias("slices")))
    order = ["lead", "hash", "slice"]
    dealt = (
        rows.join(F.broadcast(hot), "hash", "left")
        .select("doc_id", "raw", "hash", F.col("slices").isNotNull().alias("sliced"),
                F.when(F.col("slices").isNull(), F.lit(0))
                .otherwise(F.pmod(F.xxhash64("doc_id"), "slices")).alias("slice"),
                F.lower(F.substring("raw", 1, LEADING_CHARS)).alias("lead"))
        .repartitionByRange(*order))
    sorted_rows = dealt.select("doc_id", "sliced", *order, ascii_lower(F.col("raw")).alias("content"))
    same = Window.partitionBy(*order, "content")
    ranked = sorted_rows.select(
        "doc_id", "sliced", F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(same.orderBy(F.desc_nulls_last("doc_id"))).alias("place"),
        F.max("doc_id").over(same).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"))
    ranked = staged(ranked, "exact-duplicates")
    # One row per slice of a hot text; again at most a few per partition.
    whole = (ranked.filter(F.col("sliced") & (F.col("place") == 1)).groupBy("text_sha256")
             .agg(F.max("keep_id").alias("keep_all"), F.sum("group_size").alias("size_all")))
    joined = ranked.join(F.broadcast(whole), "text_sha256", "left")
    return joined.select(
        "doc_id", F.coalesce("keep_all", "keep_id").alias("keep_id"),
        F.coalesce("size_all", "group_size").alias("group_size"),
        ((F.col("place") == 1)
         & (F.col("size_all").isNull()
            | F.col("doc_id").eqNullSafe(F.col("keep_all")))).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``docs`` without the documents whose text another one keeps.

    Expects an id per document; rows that repeat an id share its fate.
    """
    groups = exact_duplicates(docs, id_column, text_column)
    dropped = groups.filter(~F.col("kept") & (F.col("doc_id") != F.col("keep_id"))).select("doc_id")
    return without(docs, id_column, dropped)
