"""Hourly price history from stored, overlapping price API responses.

Each response holds a stretch of hourly candles whose last one was still running
when it was asked for. Responses overlap, so a candle's values come from the
latest response that holds it, whatever the order in which they are read."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.session import work_path
from tessera.sources import payloads
from tessera.sources.report import staged
from tessera.sources.tables import Tables

HISTORY_FROM = dt.datetime(2024, 1, 1)
PRICES = ("open_price", "high_price", "low_price", "close_price", "volume")


def _moment(t: dt.datetime) -> Column:
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def of_symbols(responses: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Responses with `symbol` in the service's spelling; only those of the
    chosen symbols, given in any spelling (None: all)."""
    r = responses.withColumn("symbol", tx.ticker("symbol"))
    return r if symbols is None else r.filter(F.col("symbol").isin(*[tx.ticker(F.lit(s)) for s in symbols]))


def candles(responses: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Every stored candle of the usable responses, with the response it is from
    and the time of the latest candle there."""
    return (payloads.flatten_candles(of_symbols(responses, symbols), keep=["symbol", "requested_at", "response_id"],
                                     series_end="series_end")
            .withColumnRenamed("candle_time", "close_time").filter(F.col("close_time").isNotNull()))


def history(responses: DataFrame, start: dt.datetime = HISTORY_FROM, symbols: Sequence[str] | None = None) -> DataFrame:
    """One row per symbol and candle time from `start` on. All values come from
    the response asked for last (of several at one moment, the largest id)."""
    c = candles(responses, symbols).filter(F.col("close_time") >= _moment(start))
    latest = F.max_by(F.struct(*PRICES), F.struct("requested_at", "response_id"))
    return c.groupBy("symbol", "close_time").agg(latest.alias("_last")).select("symbol", "close_time", "_last.*")


def price_history(spark: SparkSession, root: str, start: dt.datetime = HISTORY_FROM,
                  symbols: Sequence[str] | None = None) -> DataFrame:
    """Hourly candles per symbol since a start time, merged from all stored responses."""
    return history(Tables(spark, root).price_responses, start, symbols)


# The candles of usable responses, one row each. Text that is not complete JSON,
# API errors and results without a candle series drop out.
_CANDLES_SQL = """
SELECT symbol, requested_at, response_id, make_timestamp(CAST(c->>0 AS BIGINT) * 1000000) AS close_time,
       CAST(c->>1 AS DOUBLE) AS open_price, CAST(c->>2 AS DOUBLE) AS high_price, CAST(c->>3 AS DOUBLE) AS low_price,
       CAST(c->>4 AS DOUBLE) AS close_price, CAST(c->>6 AS DOUBLE) AS volume
FROM (SELECT symbol, requested_at, response_id, unnest(CAST(json_extract(j, '$.result."' || k || '"') AS JSON[])) AS c
      FROM (SELECT *, unnest(json_keys(j, '$.result')) AS k
            FROM (SELECT CASE WHEN upper(symbol) = 'BTC' THEN 'XBT' ELSE upper(symbol) END AS symbol, requested_at,
                         response_id, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
                  FROM price_responses)
            WHERE j IS NOT NULL AND COALESCE(json_array_length(j, '$.error'), 0) = 0)
      WHERE k <> 'last')
"""

PRICE_HISTORY_SQL = f"""
SELECT symbol, close_time, open_price, high_price, low_price, close_price, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, close_time ORDER BY requested_at DESC, response_id DESC) AS rn
      FROM ({_CANDLES_SQL}))
WHERE rn = 1 AND close_time >= TIMESTAMP '2024-01-01 00:00:00'
"""


# ---- responses without candles ------------------------------------------------

def price_response_errors(spark: SparkSession, root: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Stored responses that add nothing to the price history, each with its
    reason: missing or unreadable text, an API error, or no candle series."""
    return payloads.payload_errors(of_symbols(Tables(spark, root).price_responses, symbols),
                                   keep=["response_id", "symbol", "requested_at"])


PRICE_RESPONSE_ERRORS_SQL = """
SELECT response_id, symbol, requested_at, reason, array_to_string(err, '; ') AS error_text
FROM (SELECT *, CASE WHEN payload IS NULL THEN 'missing' WHEN j IS NULL THEN 'unreadable' WHEN len(err) > 0 THEN 'api_error'
                     WHEN COALESCE(len(ks) - list_contains(ks, 'last')::INT, 0) = 0 THEN 'no_result' END AS reason
      FROM (SELECT *, CAST(json_extract(j, '$.error') AS VARCHAR[]) AS err, json_keys(j, '$.result') AS ks
            FROM (SELECT response_id, CASE WHEN upper(symbol) = 'BTC' THEN 'XBT' ELSE upper(symbol) END AS symbol,
                         requested_at, payload, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
                  FROM price_responses)))
WHERE reason IS NOT NULL
"""


# ---- hours still to be asked for ------------------------------------------------

def stored_hours(responses: DataFrame, start: dt.datetime = HISTORY_FROM,
                 symbols: Sequence[str] | None = None) -> DataFrame:
    """Per symbol and stored candle time on the full hour from `start` on,
    whether some response holds it finished, that is together with a later
    candle. Candles off the hour are left out: they fill no hour."""
    c = candles(responses, symbols).filter(F.col("close_time") >= _moment(start))
    return c.groupBy("symbol", "close_time").agg(F.bool_or(F.col("close_time") < F.col("series_end")).alias("finished"))


def missing_ranges(hours: DataFrame, symbols: DataFrame, start: dt.datetime = HISTORY_FROM) -> DataFrame:
    """The unbroken runs of hours, from `start` through the latest finished hour
    of any symbol, in which a symbol has no finished candle. The hours stored
    per symbol are ordered once, closed by an end mark; each gap lies between
    two finished neighbours, so no hour that lacks is ever generated."""
    on_hour = F.date_trunc("hour", "close_time") == F.col("close_time")
    last = hours.filter("finished").agg(F.date_trunc("hour", F.max("close_time")).cast("timestamp_ntz").alias("t")).scalar()
    hour = F.expr("INTERVAL 1 HOUR")
    first = F.date_trunc("hour", _moment(start) + F.expr("INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND")).cast("timestamp_ntz")
    marks = (symbols.select("symbol").distinct()
             .select("symbol", (last + hour).alias("close_time"), F.lit(True).alias("finished")))
    rows = hours.filter(on_hour & (F.col("close_time") <= last)).unionByName(marks.filter(last >= first))
    by_time = Window.partitionBy("symbol").orderBy("close_time")
    seen = (rows.withColumn("_running", F.count_if(~F.col("finished")).over(by_time)).filter("finished")
            .withColumn("_before", F.coalesce(F.lag("close_time").over(by_time), first - hour))
            .withColumn("_gone", F.coalesce(F.lag("_running").over(by_time), F.lit(0))))
    n = F.timestamp_diff("HOUR", F.col("_before"), F.col("close_time")) - 1
    return seen.filter(n > 0).select(
        "symbol", (F.col("_before") + hour).alias("first_hour"), (F.col("close_time") - hour).alias("last_hour"),
        n.cast("long").alias("n_hours"), (F.col("_running") - F.col("_gone")).cast("long").alias("n_running"))


def price_history_gaps(spark: SparkSession, root: str, start: dt.datetime = HISTORY_FROM,
                       symbols: Sequence[str] | None = None) -> DataFrame:
    """Hours that the price history still lacks per requested symbol, as the
    ranges to ask for again. The stored hours are written once, since both the
    end of the period and the gaps are read from them."""
    responses = Tables(spark, root).price_responses
    hours = staged(stored_hours(responses, start, symbols), work_path(spark, "price_hours"))
    return missing_ranges(hours, of_symbols(responses, symbols), start)


PRICE_HISTORY_GAPS_SQL = f"""
WITH c AS (SELECT symbol, close_time, close_time < max(close_time) OVER (PARTITION BY response_id) AS done
           FROM ({_CANDLES_SQL})),
h AS (SELECT symbol, close_time, bool_or(done) AS finished FROM c WHERE close_time >= TIMESTAMP '2024-01-01' GROUP BY 1, 2),
grid AS (SELECT s.symbol, t.hour
         FROM (SELECT DISTINCT CASE WHEN upper(symbol) = 'BTC' THEN 'XBT' ELSE upper(symbol) END AS symbol FROM price_responses) s,
              (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', (SELECT max(close_time) FROM h WHERE finished),
                                             INTERVAL 1 HOUR)) AS hour) t),
lack AS (SELECT g.symbol, g.hour, h.close_time IS NOT NULL AS running,
                g.hour - row_number() OVER (PARTITION BY g.symbol ORDER BY g.hour) * INTERVAL 1 HOUR AS run
         FROM grid g LEFT JOIN h ON h.symbol = g.symbol AND h.close_time = g.hour
         WHERE NOT COALESCE(h.finished, false))
SELECT symbol, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours,
       count(*) FILTER (WHERE running) AS n_running
FROM lack GROUP BY symbol, run
"""
