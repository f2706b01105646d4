"""Readers for the stored tables: ledger, feeds, messages, wallets, holders, ..."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "card_ledger", "ophist_feeds", "export_messages", "wallets", "holders", "deactivation_requests", "tran_types",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored Parquet table ``name`` inside ``data_dir``."""
    if "://" in data_dir:
        return f"{data_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_ledger")


def feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ophist_feeds")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_messages")


def wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallets")


def holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holders")


def deactivation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deactivation_requests")


def tran_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tran_types")
