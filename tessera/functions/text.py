"""String expressions and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.numeric import col, round_even


def strip(c: str | Column) -> Column:
    """Trim all leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def strip_chars(c: str | Column, chars: str, side: str = "both") -> Column:
    """Trim a set of characters from one or both ends."""
    fn = {"both": F.btrim, "right": F.rtrim, "left": F.ltrim}[side]
    return fn(col(c), F.lit(chars))


def change_case(c: str | Column, mode: str) -> Column:
    return {"title": F.initcap, "upper": F.upper, "lower": F.lower}[mode](col(c))


def parse_billions(c: str | Column) -> Column:
    """'$<n>B' to the integer n; anything else gives null."""
    return F.btrim(col(c), F.lit("$B")).try_cast("long")


def format_pct(c: str | Column, digits: int = 2, from_fraction: bool = False) -> Column:
    """'12.34%' from a percentage (or a fraction); null stays null."""
    v = col(c) * 100 if from_fraction else col(c)
    r = round_even(v, digits)
    return F.when(r.isNotNull(), F.format_string(f"%.{digits}f%%", r))


def percent_label(c: str | Column) -> Column:
    """Fraction to a whole percentage label: 0.256 gives '26%', null stays null.
    The percentage is first rounded to 6 decimals, so the noise of a computed
    fraction cannot push an exact half over; a half goes to the even number."""
    pct = F.rint(F.round(col(c) * 100, 6)).cast("long")
    return F.concat(pct.cast("string"), F.lit("%"))


def millions_label(c: str | Column, digits: int = 1) -> Column:
    """12345678 gives '12.3M': divide by a million, round half to even, add 'M'."""
    r = round_even(col(c) / F.lit(1e6), digits)
    return F.when(r.isNotNull(), F.format_string(f"%.{digits}fM", r))


def split_first(c: str | Column, sep: str = " ") -> tuple[Column, Column]:
    """Split at the first separator: (before, after); after is null without one."""
    c = col(c)
    pos = F.instr(c, sep)
    before = F.when(pos > 0, F.substring_index(c, sep, 1)).otherwise(c)
    after = F.when(pos > 0, F.substr(c, pos + F.lit(len(sep))))
    return before, after


# Ticker spellings that the price service names differently.
SYMBOL_ALIASES = {"BTC": "XBT"}


def ticker(c: str | Column, aliases: dict[str, str] | None = None) -> Column:
    """A requested ticker in the price service's spelling: upper case, known
    aliases replaced (btc, BTC and XBT all give XBT)."""
    up = F.upper(col(c))
    out = up
    for name, used in (SYMBOL_ALIASES if aliases is None else aliases).items():
        out = F.when(up == name, used).otherwise(out)
    return out
