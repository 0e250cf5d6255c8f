"""Arithmetic, rounding, coercion and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, digits: int = 0) -> Column:
    """NumPy-style rounding: scale, round half to even, unscale."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c: str | Column, digits: int = 0) -> Column:
    """SQL ROUND: halves away from zero."""
    return F.round(col(c), digits)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is 0 or either side is null."""
    return F.try_divide(col(a), col(b))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def to_number(c: str | Column) -> Column:
    """Text to double when the trimmed text is a plain decimal number, else null."""
    from tessera.functions.text import strip

    t = strip(col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def threshold_flag(c: str | Column, threshold: float) -> Column:
    """1 above the threshold, else 0 (null gives 0)."""
    return F.when(col(c) > threshold, 1).otherwise(0)


def binarize(c: str | Column, normal: int = 1) -> Column:
    """0 when the value equals `normal`, else 1 (null gives 1)."""
    return F.when(col(c) == normal, 0).otherwise(1)


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, null when whole is 0."""
    return F.try_divide(col(part) * F.lit(100.0), col(whole))


def percent_nonzero(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, null when part is 0 (no hits gives null, not 0)."""
    return F.try_divide(F.nullif(col(part), F.lit(0)) * F.lit(100.0), col(whole))


def mean_round_even(c: str | Column, digits: int, scale: int = 15) -> Column:
    """Aggregate: the mean of the values read as decimals with `scale` places,
    rounded half to even to `digits` places, so a mean that lies exactly on a
    half always rounds to even. Groups with values too large for such decimals
    take the mean of the doubles."""
    d = col(c).try_cast(f"decimal(38,{scale})")
    exact = F.when(F.count(d) == F.count(col(c)), F.bround(F.try_avg(d), digits).cast("double"))
    return F.coalesce(exact, round_even(F.avg(col(c)), digits))


def exact_pct_change_round_even(new: str | Column, base: str | Column, digits: int = 2) -> Column:
    """(new - base) / base * 100 in decimal arithmetic, rounded once, half to
    even; null when base is 0 or null. Both inputs are read at 4 decimals; these
    types leave the quotient 15 places. Values too large for them are compared
    as doubles."""
    n, b = (col(c).try_cast("decimal(18,4)") for c in (new, base))
    exact = F.bround(F.try_divide((n - b) * F.lit(100).cast("decimal(3,0)"), b), digits).cast("double")
    rough = round_even(F.try_divide((col(new) - col(base)) * F.lit(100.0), col(base)), digits)
    return F.when(n.isNotNull() & b.isNotNull(), exact).otherwise(rough)
