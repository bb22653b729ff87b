"""Builds small provider payload tables for tests (all values made up for the tests)."""

import datetime as dt

from tickerforge.sources.tables import PAYLOAD_SCHEMA

INFO_KEYS = ["industry", "sector", "fullTimeEmployees", "city", "phone", "state", "country", "website", "address1",
             "totalAssets", "totalDebt", "capitalExpenditures", "sharesOutstanding"]


def info(**kw):
    base = {"industry": "Banks", "sector": "Financials", "fullTimeEmployees": 100, "city": "Ashdale",
            "phone": "555 0100", "state": "IL", "country": "United States", "website": "https://bank.example",
            "address1": "1 Main Street", "totalAssets": 1000.0, "totalDebt": 500.0, "capitalExpenditures": -10.0,
            "sharesOutstanding": 1e6}
    base.update(kw)
    return tuple(base[k] for k in INFO_KEYS)


def bar(day, close, volume=100, open_=None):
    return (f"{day}T00:00:00-05:00", close if open_ is None else open_, close + 1, close - 1, close, volume)


def capture(capture_id, run_id, ts, symbol, info_row=None, history=None, holders=None, actions=None):
    return (capture_id, run_id, ts, symbol, info_row, history, holders, actions)


def frame(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def at(hours, seconds=0):
    return T0 + dt.timedelta(hours=hours, seconds=seconds)
