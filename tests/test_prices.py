"""Price history from overlapping responses. All prices and symbols are made up."""

import datetime as dt
import json

from tessera.plans import prices
from tessera.sources.tables import SCHEMAS

HOUR = 3600
T0 = 1704067200  # 2024-01-01 00:00


def response(i, symbol, asked, hours, price, **extra):
    """A stored response whose candles all close at `price`."""
    series = [[T0 + h * HOUR, "1", "2", "0.5", str(price), "1", "10", 3] for h in hours]
    body = {"error": [], "result": {"PAIR": series, "last": 0}, **extra}
    return i, symbol, dt.datetime(2024, 2, 1, asked), json.dumps(body)


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["price_responses"])


def closes(df):
    return {(r.symbol, int((r.close_time - dt.datetime(2024, 1, 1)).total_seconds()) // HOUR): r.close_price for r in df.collect()}


def test_latest_response_wins_and_ties_go_to_the_largest_id(spark):
    rows = [response(1, "btc", 3, [0, 1], 10), response(2, "XBT", 5, [1, 2], 20), response(3, "BTC", 4, [0, 1, 2], 30),
            response(9, "xbt", 5, [2, 3], 40), response(4, "eth", 9, [0], 50)]
    want = {("XBT", 0): 30.0, ("XBT", 1): 20.0, ("XBT", 2): 40.0, ("XBT", 3): 40.0, ("ETH", 0): 50.0}
    assert closes(prices.history(table(spark, rows))) == want
    assert closes(prices.history(table(spark, rows[::-1] * 2))) == want


def test_start_and_symbols_are_parameters(spark):
    df = table(spark, [response(1, "btc", 3, [0, 1, 2], 10), response(2, "eth", 3, [1], 20)])
    assert set(closes(prices.history(df, dt.datetime(2024, 1, 1, 1), ["Btc"]))) == {("XBT", 1), ("XBT", 2)}


def test_unusable_responses_give_no_candles_but_a_reason(spark):
    good = response(1, "a", 1, [0], 1)
    rows = [good, (2, "a", good[2], None), (3, "a", good[2], good[3][:-9]), response(4, "a", 2, [0], 9, error=["EQuery:x"]),
            (5, "a", good[2], '{"error": [], "result": {"last": 5}}')]
    df = table(spark, rows)
    assert closes(prices.history(df)) == {("A", 0): 1.0}
    errors = prices.payloads.payload_errors(df, keep=["response_id"]).collect()
    assert {r.response_id: r.reason for r in errors} == {2: "missing", 3: "unreadable", 4: "api_error", 5: "no_result"}


def test_gaps_count_running_hours_and_symbols_without_answers(spark):
    # hour 3 of A is only stored while running; B answers once, with its last candle running; C never does
    df = table(spark, [response(1, "a", 1, [0, 1], 1), response(2, "a", 2, [1, 2, 3], 1), response(3, "a", 3, [5, 6], 1),
                       response(4, "b", 3, [0, 1], 1), (5, "c", dt.datetime(2024, 2, 1), None)])
    got = prices.missing_ranges(prices.stored_hours(df), prices.of_symbols(df)).collect()
    rows = {(r.symbol, r.first_hour.hour, r.last_hour.hour, r.n_hours, r.n_running) for r in got}
    assert rows == {("A", 3, 4, 2, 1), ("B", 1, 5, 5, 1), ("C", 0, 5, 6, 0)}


def test_no_finished_candle_means_no_gaps(spark):
    df = table(spark, [response(1, "a", 1, [4], 1)])
    assert prices.missing_ranges(prices.stored_hours(df), prices.of_symbols(df)).isEmpty()
