"""Date and time expressions. Timestamps are wall-clock `timestamp_ntz`; nothing
here depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.numeric import col
from tessera.functions.text import strip


def epoch() -> Column:
    """1970-01-01 00:00:00 as a wall-clock timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Text layouts understood by parse_local_timestamp: a strict regular expression
# and the capture-group order (year, month, day, hour, minute, second).
TIMESTAMP_LAYOUTS = {
    "yyyy-MM-dd HH:mm:ss": (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
    "yyyy-MM-dd'T'HH:mm:ss": (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
    "M/d/yyyy H:mm": (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$", (3, 1, 2, 4, 5, None)),
    "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'": (
        r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?Z?$", (1, 2, 3, 4, 5, 6)),
}


def _layout(c: Column, layout: str) -> Column:
    rx, order = TIMESTAMP_LAYOUTS[layout]

    def part(i):
        if i is None:
            return F.lit(0)
        return F.regexp_extract(c, rx, i).try_cast("int")

    y, mo, d, h, mi, s = (part(i) for i in order)
    return F.when(c.rlike(rx), F.call_function("try_make_timestamp_ntz", y, mo, d, h, mi, s))


def parse_local_timestamp(c: str | Column, layouts=("yyyy-MM-dd HH:mm:ss",)) -> Column:
    """Text to a wall-clock timestamp: the first layout that reads the trimmed text
    as a real date and time wins; otherwise null (never an error)."""
    t = strip(col(c))
    return F.coalesce(*[_layout(t, lay) for lay in layouts])


def parse_iso_local(c: str | Column) -> Column:
    """ISO text such as '2025-03-04T08:00:00.000Z' read as wall-clock time: the
    'T' and the trailing 'Z' are dropped, no zone shift is applied."""
    return parse_local_timestamp(c, ("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",))


def parse_ymd(c: str | Column) -> Column:
    """Year-month-day text to a date; unreadable text gives null."""
    return F.try_to_date(strip(col(c)), "yyyy-M-d")


def parse_mdy(c: str | Column) -> Column:
    return F.try_to_date(strip(col(c)), "M/d/yyyy")


def date_from_parts(year: str | Column, month_name: str | Column, day: str | Column) -> Column:
    """A date from year, full month name and day."""
    return F.try_to_date(F.concat_ws(".", col(year).cast("string"), col(month_name),
                                     col(day).cast("string")), "yyyy.MMMM.d")


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, reading the wall clock as UTC."""
    return F.timestamp_diff("SECOND", epoch(), col(c))


def epoch_seconds_frac(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 with the fraction kept (double)."""
    return F.timestamp_diff("MICROSECOND", epoch(), col(c)) / F.lit(1e6)


def from_epoch(c: str | Column) -> Column:
    """Epoch seconds back to a wall-clock timestamp."""
    return F.timestamp_add("SECOND", col(c), epoch())


def time_of_day(c: str | Column) -> Column:
    """Seconds since midnight, usable as a group key."""
    c = col(c)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def minute_of_day(c: str | Column) -> Column:
    c = col(c)
    return F.hour(c) * 60 + F.minute(c)


def iso_week(c: str | Column) -> Column:
    return F.weekofyear(col(c))


def month_name(c: str | Column, short: bool = False) -> Column:
    return F.date_format(col(c), "MMM" if short else "MMMM")


def day_name(c: str | Column, short: bool = False) -> Column:
    return F.date_format(col(c), "EEE" if short else "EEEE")


def weekday_order(c: str | Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(col(c)) + 1


def week_label(c: str | Column, iso_year: bool = False) -> Column:
    """'2025-W07': calendar year with the two-digit ISO week. The calendar year is
    the default, so 2024-12-31 gives '2024-W01'; iso_year uses the week's year."""
    c = col(c)
    y = F.extract(F.lit("YEAROFWEEK"), c) if iso_year else F.year(c)
    return F.when(c.isNotNull(), F.format_string("%d-W%02d", y, F.weekofyear(c)))


def quarter_label(c: str | Column) -> Column:
    """'2025-Q3'."""
    c = col(c)
    return F.when(c.isNotNull(), F.format_string("%d-Q%d", F.year(c), F.quarter(c)))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed minutes from start to end, truncated toward zero."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def minutes_elapsed(start: str | Column, end: str | Column) -> Column:
    """Elapsed minutes with the fraction kept."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(6e7)


def lookback(as_of: str | Column, days: int) -> Column:
    """Start of a trailing range of `days` days ending at as_of."""
    return F.timestamp_add("DAY", F.lit(-days), col(as_of))


def years_to_event(date: str | Column, start_year: str | Column) -> Column:
    return F.year(col(date)) - col(start_year)
