"""Loading delivered CSV files straight from storage.

``read_transactions_csv`` and ``read_payments_csv`` read comma-separated files
with a header and bind columns **by header name**, so files may order or omit
columns (a transaction file without ``currency`` means INR; an empty field stays
NULL).  Every field is read as text first and then converted with the same rules
as the line parser (thousands separators in amounts, three time layouts), so an
unreadable value becomes NULL instead of failing the job.
``read_inferred_csv`` is the quick exploratory route: Spark infers the types,
and the result is then cast to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions import conform
from ledgermatch.schema import PAY_COLUMNS, PAY_SCHEMA, TXN_COLUMNS, TXN_SCHEMA
from ledgermatch.sources.feed import PAY_OUT, TXN_OUT, read_amount, read_time


def _text(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
            .option("multiLine", False).option("encoding", "UTF-8").csv(path))


def _columns(df: DataFrame) -> dict[str, str]:
    """Header names with a byte-order mark or padding removed, mapped to the read names."""
    return {c.replace("\ufeff", "").strip(): c for c in df.columns}


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed transaction log from CSV files under ``path``."""
    raw = _text(spark, path)
    names = _columns(raw)

    def col(c):
        return F.col(f"`{names[c]}`") if c in names else F.lit(None).cast("string")

    cols = {c: col(c) for c in TXN_COLUMNS}
    cols["amount"] = read_amount(col("amount"))
    cols["created_at"] = read_time(col("created_at"))
    cols["currency"] = col("currency") if "currency" in names else F.lit("INR")
    return conform(raw.select(*[cols[c].alias(c) for c in TXN_COLUMNS]), TXN_OUT)


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed settlement records from CSV files under ``path``."""
    raw = _text(spark, path)
    names = _columns(raw)

    def col(c):
        return F.col(f"`{names[c]}`") if c in names else F.lit(None).cast("string")

    cols = {c: col(c) for c in PAY_COLUMNS}
    cols["processed_amount"] = read_amount(col("processed_amount"))
    cols["processed_at"] = read_time(col("processed_at"), day_first=False, iso_t=False)
    return conform(raw.select(*[cols[c].alias(c) for c in PAY_COLUMNS]), PAY_OUT)


def read_inferred_csv(spark: SparkSession, path: str, table: str = "transactions") -> DataFrame:
    """Load with inferred types, then cast to the declared schema of ``table``
    (``transactions`` or ``payments``); absent columns become NULL."""
    raw = spark.read.option("header", True).option("inferSchema", True).csv(path)
    schema = TXN_SCHEMA if table == "transactions" else PAY_SCHEMA
    present = set(raw.columns)
    return raw.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in schema.fields])
