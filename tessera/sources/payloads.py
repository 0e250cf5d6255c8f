"""Stored price API responses flattened into typed hourly candles.

A response is JSON text of the form

    {"error": [], "result": {"<PAIR>": [[time, open, high, low, close, vwap, volume, count], ...],
                             "last": <time>}}

The text is parsed once into a VARIANT; the result object is exploded into its
keys (skipping the `last` cursor), each candle array into rows, and each row's
positions are cast to typed columns. Everything stays in Spark expressions, so
the work spreads over however many responses are stored. Responses that carry
an error, cannot be read, or hold no candle key are listed apart with a reason
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import time as tm

# Common asset names and the exchange's base symbol for them; any other name is
# upper-cased as it is. Pairs are quoted in US dollars.
SYMBOL_ALIASES = {"btc": "XBT", "eth": "ETH", "ltc": "LTC"}
QUOTE_CURRENCY = "USD"

# Positions in the 8-item candle array; vwap (5) and count (7) are not kept.
TIME_POS, OPEN_POS, HIGH_POS, LOW_POS, CLOSE_POS, VOLUME_POS = 0, 1, 2, 3, 4, 6
CURSOR_KEY = "last"


def pair_for(symbol: str | Column) -> Column:
    """Exchange pair of an asset name: 'btc' gives 'XBTUSD', 'sol' gives 'SOLUSD'."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    aliases = F.create_map(*[F.lit(x) for kv in SYMBOL_ALIASES.items() for x in kv])
    return F.concat(F.coalesce(aliases[F.lower(s)], F.upper(s)), F.lit(QUOTE_CURRENCY))


def _parsed(payloads: DataFrame, payload: str) -> DataFrame:
    v = F.try_parse_json(F.col(payload))
    return payloads.withColumn("_v", v).withColumns({
        "_err": F.try_variant_get("_v", "$.error", "array<string>"),
        "_res": F.try_variant_get("_v", "$.result", "map<string,variant>")})


def _candle_keys(res: Column) -> Column:
    return F.filter(F.map_keys(res), lambda k: k != F.lit(CURSOR_KEY))


def flatten_candles(payloads: DataFrame, payload: str = "payload", keep: Sequence[str] = (),
                    series_end: str | None = None) -> DataFrame:
    """One row per candle of every readable, error-free response: the `keep`
    columns of its response, the pair, the candle's time as a wall-clock UTC
    timestamp and its open, high, low, close and volume as doubles. A price
    that is not a number becomes null. `series_end` names a further column for
    the time of the latest candle in the same series."""
    p = _parsed(payloads, payload).filter((F.coalesce(F.size("_err"), F.lit(0)) <= 0) & F.col("_res").isNotNull())
    pairs = p.select(*keep, F.explode(F.col("_res")).alias("pair", "_series")).filter(F.col("pair") != CURSOR_KEY)
    series = pairs.withColumn("_rows", F.try_variant_get("_series", "$", "array<array<string>>"))
    last = [] if series_end is None else [tm.from_epoch(F.array_max(F.transform(
        "_rows", lambda c: F.get(c, F.lit(TIME_POS)).try_cast("long")))).alias(series_end)]
    rows = series.select(*keep, "pair", *last, F.explode("_rows").alias("_c"))

    def at(i: int, t: str) -> Column:
        return F.get(F.col("_c"), i).try_cast(t)

    return rows.select(*keep, "pair", tm.from_epoch(at(TIME_POS, "long")).alias("candle_time"),
                       at(OPEN_POS, "double").alias("open_price"), at(HIGH_POS, "double").alias("high_price"),
                       at(LOW_POS, "double").alias("low_price"), at(CLOSE_POS, "double").alias("close_price"),
                       at(VOLUME_POS, "double").alias("volume"), *([series_end] if series_end else []))


def payload_errors(payloads: DataFrame, payload: str = "payload", keep: Sequence[str] = ()) -> DataFrame:
    """Responses that give no candles, each with one reason: 'missing' (no
    text), 'unreadable' (not JSON), 'api_error' (a non-empty error list, kept
    as text) or 'no_result' (no result object, or one holding only the cursor)."""
    p = _parsed(payloads, payload)
    reason = (F.when(F.col(payload).isNull(), "missing")
              .when(F.col("_v").isNull(), "unreadable")
              .when(F.coalesce(F.size("_err"), F.lit(0)) > 0, "api_error")
              .when(F.col("_res").isNull() | (F.size(_candle_keys(F.col("_res"))) == 0), "no_result"))
    return (p.select(*keep, reason.alias("reason"), F.array_join("_err", "; ").alias("error_text"))
            .filter(F.col("reason").isNotNull()))
