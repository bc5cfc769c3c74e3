"""Table schemas of the payment ledger.

The transaction log is the gateway's raw record of every attempted payment; the
settlement table is the processor's record of what it actually settled.  A
settlement names the transaction it settles through ``transaction_id``, which is
neither unique nor guaranteed to exist in the log.
"""

from pyspark.sql import types as T

TXN_COLUMNS = [
    "transaction_id", "user_id", "sender_upi", "receiver_upi", "amount", "currency",
    "status", "upi_app", "bank", "category", "created_at", "device_type", "city",
]

PAY_COLUMNS = ["payment_id", "transaction_id", "processed_amount", "payment_status", "processed_at"]

CHANGE_COLUMNS = [
    "change_id", "payment_id", "transaction_id", "op", "version",
    "processed_amount", "payment_status", "processed_at", "changed_at",
]

MONEY = T.DecimalType(12, 2)

TXN_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("sender_upi", T.StringType()),
    T.StructField("receiver_upi", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("upi_app", T.StringType()),
    T.StructField("bank", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("city", T.StringType()),
])

PAY_SCHEMA = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("processed_amount", MONEY),
    T.StructField("payment_status", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("payment_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("processed_amount", MONEY),
    T.StructField("payment_status", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Declared text lengths of the ledger tables, in characters.
TXN_LENGTHS = {
    "transaction_id": 50, "user_id": 50, "sender_upi": 100, "receiver_upi": 100,
    "currency": 3, "status": 20, "upi_app": 50, "bank": 50, "category": 50,
    "device_type": 20, "city": 50,
}
PAY_LENGTHS = {"payment_id": 50, "transaction_id": 50, "payment_status": 20}

# The status values the ledger declares as valid.
VALID_STATUSES = ["SUCCESS", "FAILED", "PENDING"]
