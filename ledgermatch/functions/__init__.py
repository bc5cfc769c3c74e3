"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation.
"""

from ledgermatch.functions.columns import (
    conform,
    count_where,
    delay_micros,
    delay_seconds,
    full_hour,
    is_status,
    ntz_literal,
    pct,
    round_seconds,
    rounded_ratio,
    status_filter,
    sum_where,
)
from ledgermatch.functions.labels import (
    amount_band,
    amount_band_floor,
    delay_category,
    time_segment,
    weekday_name,
    weekday_number,
)

__all__ = [
    "amount_band", "amount_band_floor", "conform", "count_where", "delay_category",
    "delay_micros", "delay_seconds", "full_hour", "is_status", "ntz_literal", "pct", "round_seconds", "rounded_ratio", "status_filter", "sum_where",
    "time_segment", "weekday_name", "weekday_number",
]
