"""Typed readers for the ledger tables stored as Parquet.

Each reader selects exactly the declared columns with their declared types, so
the Parquet scan reads only those columns and later filters reach the scan as
pushed predicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.schema import CHANGE_SCHEMA, FEED_SCHEMA, PAY_SCHEMA, TXN_SCHEMA

TABLES = {
    "txn_log": TXN_SCHEMA,
    "settlements": PAY_SCHEMA,
    "settlement_changes": CHANGE_SCHEMA,
    "feed_lines": FEED_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ledger table ``name`` from ``root`` with its declared schema."""
    schema = TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The raw transaction log."""
    return read_table(spark, root, "txn_log")


def read_settlements(spark: SparkSession, root: str) -> DataFrame:
    """The processor's settlement records."""
    return read_table(spark, root, "settlements")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The processor's settlement change feed."""
    return read_table(spark, root, "settlement_changes")


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of delivered CSV exports."""
    return read_table(spark, root, "feed_lines")
