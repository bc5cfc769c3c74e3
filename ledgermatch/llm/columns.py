"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def one_spaced(text: str | Column) -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text_or_empty(text), WHITE_SPACE, " ")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with leading underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def row_key(doc_id: str, text: str) -> Column:
    """A never-NULL 128-bit key of a document: its id together with its text.

    Tables can repeat an id or lack it; rows that agree in both are the same document.
    """
    return F.md5(F.concat_ws(":", F.col(doc_id).cast("string"), F.md5(text_or_empty(text))))


def first_with_key(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each ``key`` in the one column of ``keys``."""
    name, copy = unused(docs, "_key"), unused(docs, "_copy")
    matched = docs.withColumn(name, key).join(keys.toDF(name), name, "left_semi")
    # The join has brought rows with the same key together, so this needs no further shuffle.
    numbered = matched.withColumn(copy, F.row_number().over(Window.partitionBy(name).orderBy(name)))
    return numbered.where(F.col(copy) == 1).select(*docs.columns)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """All rows, or where they are more than ``size``, about that many, chosen by the hash of ``key``."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(share * (1 << 40)))


def balanced_sample(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows with distinct values of ``key``, equally many of each ``group``, or all of a
    group that has fewer.  However many copies a value has, one of them is taken.

    One row per group is broadcast, so that ``rows`` are not shuffled: groups are meant to be the
    classes of a model, which the driver holds anyway."""
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 40))
    shares = rows.groupBy(group).agg(F.approx_count_distinct(draw).alias("_distinct"))
    each = F.lit(float(size)) / F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    chosen = rows.join(F.broadcast(shares.withColumn("_each", each)), group).where(draw < F.col("_each") / F.col("_distinct") * F.lit(1 << 40))
    return chosen.select(*rows.columns).dropDuplicates([group, key])
