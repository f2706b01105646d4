"""From raw documents to packed training sequences: five stages, each written before the next begins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.decontamination import remove_benchmark_text
from ledgerfeed.llm.packing import pack_sequences
from ledgerfeed.llm.quality_rules import POLICIES, keep_good
from ledgerfeed.llm.simhash import drop_near_duplicates
from ledgerfeed.llm.suffix_dedup import remove_repeated_bytes
from ledgerfeed.session import write_and_read
from ledgerfeed.sources.tables import read_table


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The columns of the documents table with another text and its length."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the standard quality policy rejects."""
    return keep_good(docs, POLICIES["standard"])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked by 2 or fewer differing bits."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out what an earlier document has too, from 50 bytes on. Parts of characters at the cuts go as well."""
    kept = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(kept), kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("�"), F.lit("")))
    return _with_text(remove_repeated_bytes(docs, length=50), whole, docs.columns)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out benchmark passages of 10 words, and drop documents that mostly consist of them."""
    found = remove_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"), size=10)
    return _with_text(found, F.col("text"), docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts, as UTF-8 bytes, into training sequences of 2,048, 4,096 or 8,192 bytes."""
    return pack_sequences(
        docs.select("doc_id", F.col("text").cast("binary").alias("content")),
        F.octet_length("content"), capacities=(2048, 4096, 8192), content=F.col("content"),
    )


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("benchmark_text", benchmark_text),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the pieces of documents in their sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), name)
    return docs
