"""Ready-to-run corpus jobs: each reads the tables of a folder and returns one result.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_leaks
from strata.llm.divergence import source_divergence
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.fill_in_middle import fill_in_middle, restored
from strata.llm.licenses import find_licenses
from strata.llm.packing import pack_documents
from strata.llm.quality import fit_quality, score_quality
from strata.llm.sentence_dedup import remove_repeated_passages
from strata.llm.sharding import assign_shards
from strata.llm.simhash import near_duplicates
from strata.llm.suffix_dedup import remove_repeated_strings
from strata.llm.toxicity import fit_severity, score_severity
from strata.sources.tables import table_path

SHARDS = [f"shard-{i:03d}" for i in range(128)]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 128, and the table slot that decides it."""
    docs = read_corpus_table(spark, folder, "documents")
    return assign_shards(docs.select("doc_id"), SHARDS)


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words it shares with benchmark items and a digest of those items."""
    found = find_leaks(read_corpus_table(spark, folder, "documents"),
                       read_corpus_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "leak.n_words", "leak.n_hit",
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return near_duplicates(read_corpus_table(spark, folder, "documents"))


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return pack_documents(read_corpus_table(spark, folder, "documents"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return exact_duplicates(read_corpus_table(spark, folder, "documents"))


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and what was removed."""
    return remove_repeated_passages(read_corpus_table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in the documents."""
    return find_licenses(read_corpus_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected toxicity severity and verdict."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_severity(docs, read_corpus_table(spark, folder, "labels"))
    return score_severity(docs, model).select("doc_id", "severity", "toxic")


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it earlier documents hold in strings of 50 bytes, and what remains."""
    found = remove_repeated_strings(read_corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def score_quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and verdict; a fifth of the labels is held out to judge them."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, read_corpus_table(spark, folder, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))


def format_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text restored from it."""
    cut = fill_in_middle(read_corpus_table(spark, folder, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def audit_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words."""
    return source_divergence(read_corpus_table(spark, folder, "documents"))
