"""Parsing delivered CSV exports held as raw lines.

Each delivered file arrives as rows ``(line_id, file_name, line_no, line)``.  Line 1
of a file is its header naming the columns; later lines are data.  The parser:

* strips a leading byte-order mark and a trailing carriage return, and skips
  blank lines;
* splits on commas outside double quotes, drops the quotes, and reads an empty
  field as NULL;
* binds fields to columns by the header's names, so files may order or omit
  columns (a transaction file without ``currency`` means INR);
* reads amounts with optional thousands separators and times in the accepted
  formats.

Two modes share this parser.  The *permissive* load keeps every line whose field
count matches its header and leaves unreadable values NULL.  The *strict* ingest
accepts a line only when its key, amount and time read correctly and quarantines
every other data line with a reason.

Data lines meet their header through a join on ``file_name``; the header side
has one row per file, so adaptive execution broadcasts it whenever it is small
and splits a skewed file otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import conform
from ledgermatch.schema import PAY_COLUMNS, TXN_COLUMNS

TXN_FILES = "gw_txn_%"
PAY_FILES = "psp_settle_%"

# Stands for a comma that ends a field; a Unicode noncharacter, which no text file holds.
FIELD_END = "\uffff"
# Decimal with optional thousands separators; the strict form allows at most two decimals.
DECIMAL_TEXT = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$"
STRICT_DECIMAL_TEXT = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?$"
# What a column must hold throughout to be read as a whole or a decimal number.
WHOLE_NUMBER = r"^-?[0-9]{1,18}\z"
DECIMAL_NUMBER = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"
# Accepted time layouts: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, dd/MM/yyyy HH:mm:ss.
ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"
SPACE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
DAY_FIRST_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def _raw_fields(text: Column) -> Column:
    """Fields of a CSV line without their quotes.  Commas inside double quotes do not
    split; a quote that is never closed reaches to the end of the line."""
    marked = F.transform(F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 1, part).otherwise(F.translate(part, ",", FIELD_END)))
    return F.split(F.array_join(marked, ""), FIELD_END, -1)


def header_names(text: Column) -> Column:
    """Column names of a cleaned header line."""
    return F.transform(_raw_fields(text), F.trim)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: commas inside double quotes do not split, quotes are
    dropped, and an empty field is NULL."""
    return F.transform(_raw_fields(line), lambda f: F.nullif(f, F.lit("")))


def parse_lines(lines: DataFrame, file_pattern: str) -> DataFrame:
    """Data lines of the files matching ``file_pattern`` with their fields and their
    file's header.  Blank lines are dropped; ``header`` is NULL when the file has no
    header line."""
    files = lines.where(F.col("file_name").like(file_pattern)).withColumn("text", clean_line(F.col("line")))
    headers = (files.where(F.col("line_no") == 1)
               .select("file_name", header_names(F.col("text")).alias("header")))
    data = (files.where((F.col("line_no") > 1) & (F.trim(F.col("text")) != F.lit("")))
            .select("file_name", "line_no", "line", split_fields(F.col("text")).alias("fields")))
    return (data.join(headers, "file_name", "left")
            .withColumn("_count_ok", F.coalesce(F.size("fields") == F.size("header"), F.lit(False))))


def field(name: str) -> Column:
    """The field of column ``name`` by header position; NULL when the header lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def has_column(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("header"), F.lit(name)), F.lit(False))


def read_amount(text: Column) -> Column:
    """A decimal with optional thousands separators as decimal(12,2), else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT),
                  F.regexp_replace(text, ",", "").try_cast("decimal(12,2)"))


def _time_from(text: Column, pattern: str, order: tuple[int, int, int]) -> Column:
    y, m, d = [F.regexp_extract(text, pattern, i).cast("int") for i in order]
    hh, mi, ss = [F.regexp_extract(text, pattern, i).cast("int") for i in (4, 5, 6)]
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(y, m, d, hh, mi, ss))


def read_time(text: Column, day_first: bool = True, iso_t: bool = True) -> Column:
    """A time in an accepted layout as timestamp_ntz, else NULL (impossible dates too)."""
    iso = _time_from(text, ISO_TIME if iso_t else SPACE_TIME, (1, 2, 3))
    if not day_first:
        return iso
    return F.coalesce(iso, _time_from(text, DAY_FIRST_TIME, (3, 2, 1)))


def _transactions(parsed: DataFrame) -> DataFrame:
    cols = {c: field(c) for c in TXN_COLUMNS}
    cols["amount"] = read_amount(field("amount"))
    cols["created_at"] = read_time(field("created_at"))
    cols["currency"] = F.when(has_column("currency"), field("currency")).otherwise(F.lit("INR"))
    return parsed.select(*[cols[c].alias(c) for c in TXN_COLUMNS], "file_name", "line_no", "line",
                         "_count_ok", field("amount").alias("_amount_text"),
                         field("created_at").alias("_time_text"))


def _payments(parsed: DataFrame) -> DataFrame:
    cols = {c: field(c) for c in PAY_COLUMNS}
    cols["processed_amount"] = read_amount(field("processed_amount"))
    cols["processed_at"] = read_time(field("processed_at"), day_first=False, iso_t=False)
    return parsed.select(*[cols[c].alias(c) for c in PAY_COLUMNS], "file_name", "line_no", "line",
                         "_count_ok", field("processed_amount").alias("_amount_text"),
                         field("processed_at").alias("_time_text"))


TXN_OUT = ("transaction_id string, user_id string, sender_upi string, receiver_upi string, amount decimal(12,2), "
           "currency string, status string, upi_app string, bank string, category string, "
           "created_at timestamp_ntz, device_type string, city string")
PAY_OUT = ("payment_id string, transaction_id string, processed_amount decimal(12,2), payment_status string, "
           "processed_at timestamp_ntz")
LINE_KEY = ", file_name string, line_no int"


def load_transactions(lines: DataFrame) -> DataFrame:
    """Permissive typed load of transaction files: every line whose field count
    matches its header, unreadable amounts and times as NULL."""
    return conform(_transactions(parse_lines(lines, TXN_FILES)).where(F.col("_count_ok")), TXN_OUT)


def load_payments(lines: DataFrame) -> DataFrame:
    """Permissive typed load of settlement files."""
    return conform(_payments(parse_lines(lines, PAY_FILES)).where(F.col("_count_ok")), PAY_OUT)


def _txn_reason() -> Column:
    return (F.when(~F.col("_count_ok"), F.lit("field count differs from header"))
            .when(F.col("transaction_id").isNull(), F.lit("missing transaction_id"))
            .when(F.col("_amount_text").isNull() | ~F.col("_amount_text").rlike(STRICT_DECIMAL_TEXT)
                  | F.col("amount").isNull(), F.lit("unreadable amount"))
            .when(F.col("created_at").isNull(), F.lit("unreadable created_at")))


def _pay_reason() -> Column:
    amount_bad = F.col("_amount_text").isNotNull() & (
        ~F.col("_amount_text").rlike(STRICT_DECIMAL_TEXT) | F.col("processed_amount").isNull())
    time_bad = F.col("_time_text").isNotNull() & F.col("processed_at").isNull()
    return (F.when(~F.col("_count_ok"), F.lit("field count differs from header"))
            .when(F.col("payment_id").isNull(), F.lit("missing payment_id"))
            .when(amount_bad, F.lit("unreadable processed_amount"))
            .when(time_bad, F.lit("unreadable processed_at")))


def checked_transactions(lines: DataFrame) -> DataFrame:
    """Every transaction data line, typed, with ``reason`` (NULL when valid)."""
    return _transactions(parse_lines(lines, TXN_FILES)).withColumn("reason", _txn_reason())


def checked_payments(lines: DataFrame) -> DataFrame:
    """Every settlement data line, typed, with ``reason`` (NULL when valid)."""
    return _payments(parse_lines(lines, PAY_FILES)).withColumn("reason", _pay_reason())


def ingest_transactions(lines: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Strict ingest: (valid typed rows with file_name and line_no, quarantine).

    ``store`` can keep the parsed lines, so that both results read them instead of parsing the lines again."""
    checked = store(checked_transactions(lines))
    valid = conform(checked.where(F.col("reason").isNull()), TXN_OUT + LINE_KEY)
    return valid, conform(checked.where(F.col("reason").isNotNull()), QUARANTINE_SCHEMA)


def ingest_payments(lines: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Strict ingest of settlement files: (valid rows, quarantine); ``store`` as for transactions."""
    checked = store(checked_payments(lines))
    valid = conform(checked.where(F.col("reason").isNull()), PAY_OUT + LINE_KEY)
    return valid, conform(checked.where(F.col("reason").isNotNull()), QUARANTINE_SCHEMA)


def feed_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: kind, non-blank data lines, accepted and rejected lines,
    and whether a transaction file names ``currency`` (NULL for settlement files)."""
    kind = (F.when(F.col("file_name").like(TXN_FILES), F.lit("transactions"))
            .when(F.col("file_name").like(PAY_FILES), F.lit("settlements")))
    files = (lines.where(F.col("line_no") == 1)
             .select("file_name", kind.alias("kind"),
                     F.array_contains(header_names(clean_line(F.col("line"))), F.lit("currency")).alias("_cur"))
             .where(F.col("kind").isNotNull()))
    checked = (checked_transactions(lines).select("file_name", "reason")
               .unionByName(checked_payments(lines).select("file_name", "reason")))
    stats = checked.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"),
                                              F.count_if(F.col("reason").isNull()).alias("accepted"))
    out = files.join(stats, "file_name", "left").select(
        "file_name", "kind", F.coalesce(F.col("data_lines"), F.lit(0)).alias("data_lines"),
        F.coalesce(F.col("accepted"), F.lit(0)).alias("accepted"),
        F.when(F.col("kind") == F.lit("transactions"), F.col("_cur")).alias("has_currency"))
    out = out.withColumn("rejected", F.col("data_lines") - F.col("accepted"))
    return conform(out, "file_name string, kind string, data_lines bigint, accepted bigint, rejected bigint, "
                        "has_currency boolean")


def load_counts(lines: DataFrame) -> DataFrame:
    """Loaded and rejected data lines of the permissive load, per table."""
    def counts(parsed: DataFrame, tbl: str) -> DataFrame:
        return parsed.agg(F.count_if(F.col("_count_ok")).alias("row_count"),
                          F.count_if(~F.col("_count_ok")).alias("rejected_count")).select(
            F.lit(tbl).alias("tbl"), "row_count", "rejected_count")

    out = counts(parse_lines(lines, TXN_FILES), "transactions").unionByName(
        counts(parse_lines(lines, PAY_FILES), "payments"))
    return conform(out, "tbl string, row_count bigint, rejected_count bigint")


def fields_by_column(lines: DataFrame) -> DataFrame:
    """Every field of every data line that fits its file's header: ``file_name``, ``line_no``,
    ``position`` (from 1) and ``value``."""
    return (parse_lines(lines, "%").where("_count_ok").select("file_name", "line_no", F.posexplode("fields").alias("position", "value"))
            .withColumn("position", F.col("position") + 1))


def inferred_types(lines: DataFrame) -> DataFrame:
    """The type that all values of a column read as, for each column of each delivered file:
    ``bigint``, ``decimal``, ``timestamp`` or else ``string``.  All lines are read, so one
    unreadable value anywhere makes a column ``string``; so does having no values."""
    columns = (lines.where("line_no = 1").select("file_name", F.posexplode(header_names(clean_line(F.col("line")))).alias("position", "column_name"))
               .withColumn("position", F.col("position") + 1))
    value = F.col("value")
    reads_as = {"bigint": value.rlike(WHOLE_NUMBER), "decimal": value.rlike(DECIMAL_NUMBER), "timestamp": read_time(value).isNotNull()}
    stats = fields_by_column(lines).where(value.isNotNull()).groupBy("file_name", "position").agg(
        F.count("value").alias("value_count"), *[F.every(test).alias(f"_{name}") for name, test in reads_as.items()])
    found = F.coalesce(*[F.when(F.col(f"_{name}"), F.lit(name)) for name in reads_as], F.lit("string"))
    return conform(columns.join(stats, ["file_name", "position"], "left")
                   .withColumns({"value_count": F.coalesce("value_count", F.lit(0)), "inferred_type": found}),
                   "file_name string, position int, column_name string, value_count bigint, inferred_type string")


def typed_fields(lines: DataFrame, types: DataFrame) -> DataFrame:
    """All fields under the types found: each value as text and in the column of its type.

    One row per field, so files of any layout share the table."""
    value, kind = F.col("value"), F.col("inferred_type")
    return fields_by_column(lines).join(types.drop("value_count"), ["file_name", "position"]).select(
        "file_name", "line_no", "position", "column_name", "inferred_type", "value",
        F.when(kind == "bigint", value.try_cast("bigint")).alias("bigint_value"),
        F.when(kind == "decimal", F.regexp_replace(value, ",", "").try_cast("decimal(38,6)")).alias("decimal_value"),
        F.when(kind == "timestamp", read_time(value)).alias("timestamp_value"))
