"""Corpus jobs over stored tables, each returning a compact digest of what its operator did.

Every job takes the session and the folder of the tables, and works on whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.clustering import cluster_vectors
from ledgerfeed.llm.decontamination import find_benchmark_text
from ledgerfeed.llm.divergence import source_divergence
from ledgerfeed.llm.language_id import identify, train
from ledgerfeed.llm.license_scan import find_notices
from ledgerfeed.llm.packing import pack_sequences
from ledgerfeed.llm.quality_rules import POLICIES, rule_ledger
from ledgerfeed.llm.sharding import shard_by_curve
from ledgerfeed.llm.simhash import near_duplicates
from ledgerfeed.llm.substring_dedup import remove_repeated_words
from ledgerfeed.llm.warc import read_archives, write_archives
from ledgerfeed.session import new_run_dir, write_and_read
from ledgerfeed.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*columns)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, removed words, and a digest of what is left once every passage of
    50 words of an earlier document is cut out."""
    found = remove_repeated_words(_documents(spark, data_dir, "doc_id", "text"), length=50)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return found.select("doc_id", F.col("n_units").alias("n_words"), removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of exact licence names, and the labels of all licence notices, also of
    those with small errors in their wording."""
    found = find_notices(_documents(spark, data_dir, "doc_id", "text"))
    exact = F.filter("notices", lambda n: n["exact"])
    starts = F.transform(exact, lambda n: n["first_word"])

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside passages of 10 words that a benchmark item has too, and a digest of these items."""
    found = find_benchmark_text(_documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark"), size=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: measurements, failed rules as bits, and whether the standard policy keeps it."""
    ledger = rule_ledger(_documents(spark, data_dir, "doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~POLICIES["length_and_repetition"].accepts(F.col("failures"))).alias("base_failed"),
        POLICIES["standard"].accepts(F.col("failures")).alias("kept"), "failures",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: how it is recorded once all pages are written as WARC archives and read back."""
    pages = read_table(spark, data_dir, "pages")
    path = new_run_dir(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("refers_to").cast(kind).alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document, as UTF-8 bytes, stands in training sequences of 2,048, 4,096 or 8,192 bytes."""
    docs = _documents(spark, data_dir, "doc_id", "text").select("doc_id", F.octet_length("text").alias("n_bytes"))
    return pack_sequences(docs, F.col("n_bytes"), capacities=(2048, 4096, 8192))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its predicted language. A third of the documents, by a checksum of their ids, is held out of
    the training."""
    docs = _documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), train(docs.where(~held_out))).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint over 3-word shingles, and its group of documents linked by 2 or fewer differing bits."""
    return near_duplicates(_documents(spark, data_dir, "doc_id", "text"), shingle=3, distance=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its place in 40 shards of equal row counts, cut from a Hilbert curve through source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    docs = write_and_read(docs, "document-metadata")  # the steps below then don't read the texts again
    return shard_by_curve(docs, ("source", "lang", "size"), shards=40, ties=("text_crc32", "doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector of 64 components: its cluster of 8 after 10 rounds of k-means, distances, and a digest of the centroid."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    first = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(vectors, "embedding", first, clusters=8, rounds=10, size=64, scale=1024).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source of each language: how far every other source is from it, and the 10 terms it prefers most."""
    return source_divergence(_documents(spark, data_dir, "text", "lang", "source"), least_docs=10, top=10)
