"""Arithmetic helpers: exact percentages, settlement delays and output typing."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_status(col: Column | str, value: str) -> Column:
    """Exact-text status test; NULL counts as false."""
    return F.coalesce(_col(col) == F.lit(value), F.lit(False))


def status_filter(col: Column | str, value: str) -> Column:
    """Exact-text status predicate for ``where``: plain equality, so it reaches the
    Parquet scan as a pushed filter (NULL statuses drop out, as in any filter)."""
    return _col(col) == F.lit(value)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (0 when none), as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def sum_where(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows where ``cond`` is true; NULL when no row qualifies."""
    return F.sum(F.when(F.coalesce(cond, F.lit(False)), _col(value)))


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``100 * num / den`` rounded half-up to ``places``, exactly, as a double.

    ``num`` and ``den`` are non-negative integer counts.  The rounding is done in
    integer arithmetic (``(2 * 10^(p+2) * num + den) div (2 * den)``), so no binary
    floating point enters before the final scaling.  NULL when ``den`` is 0.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scaled = F.call_function("div", n * F.lit(2 * 10 ** (places + 2)) + d, d * F.lit(2))
    return F.when(d > 0, scaled.cast("double") / F.lit(float(10 ** places)))


def rounded_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` of whole numbers rounded to ``places``, ties away from zero, as a double.

    Like :func:`pct` it rounds once, in integer arithmetic; ``num`` may be negative.  NULL when ``den`` is 0."""
    n, d = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    scaled = F.call_function("div", F.abs(n) * F.lit(2 * 10 ** places) + d, d * F.lit(2))
    return F.when(d > 0, F.sign(n) * scaled.cast("double") / F.lit(float(10 ** places)))


def delay_micros(start: Column | str, end: Column | str) -> Column:
    """Exact ``end - start`` in microseconds (bigint); NULL if either side is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def delay_seconds(start: Column | str, end: Column | str) -> Column:
    """Exact ``end - start`` in seconds as decimal(20,6)."""
    return (delay_micros(start, end).cast("decimal(20,0)") * F.lit(0.000001).cast("decimal(7,6)")).cast(
        "decimal(20,6)")


def round_seconds(seconds: Column | str, places: int) -> Column:
    """Round a decimal number of seconds half-up (away from zero on ties)."""
    return F.round(_col(seconds), places)


def full_hour(time: Column | str) -> Column:
    """``time`` cut to the full hour.  It stays without a zone, so no session time zone shifts it."""
    t = _col(time)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal.  Built from text, so the session and the
    Python process time zones cannot shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Project ``df`` onto ``schema`` (``"name type, ..."``), casting each column."""
    cols = []
    for part in re.split(r",(?![^(]*\))", schema):
        name, typ = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*cols)
