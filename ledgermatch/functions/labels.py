"""Business labels: delay bands, peak periods, amount bands and weekdays.

Each rule is a ``CASE WHEN`` chain evaluated top to bottom; the first true
condition wins and a NULL condition falls through to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay bands, in seconds of settlement delay (unrounded): above the first
# threshold is a high delay, above the second a moderate one.
HIGH_DELAY_LABEL = "High Delay"
MODERATE_DELAY_LABEL = "Moderate Delay"
NORMAL_DELAY_LABEL = "Normal"

# Peak periods by hour of day, inclusive ranges.
PEAK_PERIODS = [
    (7, 10, "Morning Peak"),
    (12, 14, "Afternoon Peak"),
    (19, 22, "Evening Peak"),
]
OFF_PEAK_LABEL = "Off-Peak"

# Amount bands: (upper bound, exclusive; label).  The last band has no upper bound
# and also receives NULL amounts.
AMOUNT_BANDS = [
    (1000, "< ₹1,000"),
    (5000, "₹1,000 – ₹5,000"),
    (10000, "₹5,000 – ₹10,000"),
    (50000, "₹10,000 – ₹50,000"),
]
TOP_AMOUNT_BAND = "> ₹50,000"

# English weekday names, Sunday first (day number 0).
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def delay_category(seconds: Column, moderate_s: float = 30, high_s: float = 60) -> Column:
    """Band an unrounded delay; negative and NULL delays are ``Normal``."""
    return (F.when(seconds > F.lit(high_s), F.lit(HIGH_DELAY_LABEL))
            .when(seconds > F.lit(moderate_s), F.lit(MODERATE_DELAY_LABEL))
            .otherwise(F.lit(NORMAL_DELAY_LABEL)))


def time_segment(hour: Column) -> Column:
    """Peak-period label of an hour of day; NULL hours are off-peak."""
    expr = None
    for lo, hi, label in PEAK_PERIODS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OFF_PEAK_LABEL))


def amount_band(amount: Column) -> Column:
    """Amount band label; the lower edge is included, NULL goes to the top band."""
    expr = None
    for upper, label in AMOUNT_BANDS:
        cond = amount < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(TOP_AMOUNT_BAND))


def amount_band_floor(label: Column) -> Column:
    """Sort position of an amount band label (0 for the lowest band)."""
    expr = None
    for i, (_, name) in enumerate(AMOUNT_BANDS):
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(AMOUNT_BANDS)))


def weekday_number(ts: Column) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(ts) - F.lit(1)).cast("int")


def weekday_name(ts: Column, pad: bool = True) -> Column:
    """English weekday name, right-padded with spaces to 9 characters by default."""
    name = F.when(ts.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(ts)))
    return F.rpad(name, 9, " ") if pad else name
