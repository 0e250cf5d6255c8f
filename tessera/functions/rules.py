"""Business rules of the operational reports, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.numeric import col, round_even, round_half_up
from tessera.functions.text import strip

# Production periods of a day: label, start and end (start inclusive, end
# exclusive). P5 runs across midnight. Times between bands have no period.
PERIOD_BANDS = (
    ("P1", "08:00", "10:35"),
    ("P2", "11:00", "14:35"),
    ("P3", "15:00", "18:35"),
    ("P4", "18:35", "20:05"),
    ("P5", "20:30", "01:50"),
    ("P6", "02:15", "05:05"),
)

# Shifts: Day 08:00-18:30, Night 19:00-05:00 (across midnight).
SHIFT_BANDS = (
    ("Day", "08:00", "18:30"),
    ("Night", "19:00", "05:00"),
)

# Weekday groups of the rate schedule, keyed by three-letter day name.
SCHEDULE_GROUPS = (
    ("Front End", ("Sun", "Mon", "Tue")),
    ("Midweek", ("Wed",)),
    ("Back End", ("Thu", "Fri", "Sat")),
)

# Score bands with inclusive bounds.
SCORE_BANDS = (
    ("Negative", 1, 5),
    ("Neutral", 6, 8),
    ("Positive", 9, 10),
)


def _minutes(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * 60 + int(m)


def band_labels(bands=PERIOD_BANDS) -> list:
    """The label of every minute of the day (index 0-1439), None between bands.
    A band whose end is before its start wraps midnight; the first band listed
    wins where bands overlap."""
    out = [None] * 1440
    for label, start, end in reversed(bands):
        s, e = _minutes(start), _minutes(end)
        for m in (range(s, e) if s <= e else [*range(s, 1440), *range(0, e)]):
            out[m] = label
    return out


def assign_band(minute_of_day: str | Column, bands=PERIOD_BANDS) -> Column:
    """Label of the band holding a minute of the day (0-1439), else null: one
    lookup in a constant per-minute array, so the minute expression is used
    once however many bands there are. The array is one literal, split once."""
    labels = F.split(F.lit("|".join(label or "" for label in band_labels(bands))), r"\|")
    return F.nullif(F.get(labels, col(minute_of_day)), F.lit(""))


def assign_period(minute_of_day: str | Column, bands=PERIOD_BANDS) -> Column:
    return assign_band(minute_of_day, bands)


def assign_shift(minute_of_day: str | Column, bands=SHIFT_BANDS) -> Column:
    return assign_band(minute_of_day, bands)


def schedule_group(dow: str | Column, groups=SCHEDULE_GROUPS, default: str = "unknown") -> Column:
    """Group of a three-letter day name after trimming and title-casing; anything
    else (a full name such as 'Monday', or null) gives `default`."""
    d = F.initcap(strip(col(dow)))
    expr = None
    for label, days in groups:
        cond = d.isin(*days)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def variance_pct(actual: str | Column, plan: str | Column, digits: int | None = 2,
                 halves: str = "even") -> Column:
    """(actual - plan) / plan * 100, null when plan is 0; optionally rounded."""
    v = F.try_divide((col(actual) - col(plan)) * F.lit(100.0), col(plan))
    if digits is None:
        return v
    return round_even(v, digits) if halves == "even" else round_half_up(v, digits)


def alignment_status(pct: str | Column, tolerance: float = 5.0, null_aligned: bool = False) -> Column:
    """'Aligned' when |pct| <= tolerance, else 'Not Aligned'. A null pct is
    'Not Aligned' unless null_aligned."""
    p = col(pct)
    out = F.when(F.abs(p) <= tolerance, "Aligned")
    if null_aligned:
        return out.when(p.isNull(), "Aligned").otherwise("Not Aligned")
    return out.otherwise("Not Aligned")


def exceeds_status(pct: str | Column, tolerance: float = 5.0) -> Column:
    """SQL form: 'Not Aligned' when |pct| > tolerance, else 'Aligned' (null too)."""
    return F.when(F.abs(col(pct)) > tolerance, "Not Aligned").otherwise("Aligned")


def prediction_deviation(pred: str | Column, actual: str | Column) -> Column:
    """(pred - actual) / actual * 100; the base is the actual value."""
    return F.try_divide((col(pred) - col(actual)) * F.lit(100.0), col(actual))


def basis_points(hours: str | Column, volume: str | Column) -> Column:
    """hours / volume * 10000 when volume > 0, else 0 (null volume too)."""
    v = col(volume)
    return F.when(v > 0, col(hours) / v * F.lit(10000.0)).otherwise(F.lit(0.0))


def bmi(weight_kg: str | Column, height_cm: str | Column) -> Column:
    """Body mass index: weight over squared height in metres, null at height 0."""
    return F.try_divide(col(weight_kg), F.pow(col(height_cm) / F.lit(100.0), 2))


def score_band(c: str | Column, bands=SCORE_BANDS) -> Column:
    v = col(c)
    expr = None
    for label, lo, hi in bands:
        cond = v.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
