"""Returns of reported portfolios and of analysts' calls, on small tables that the tests make up."""

import datetime as dt

import pytest

from tickerforge.plans.holdings import portfolio_returns
from tickerforge.plans.market import market_index, track_record

PRICES = "symbol string, date date, close_price double"


def day(text):
    return dt.date.fromisoformat(text)


def test_portfolio_returns(spark):
    prices = spark.createDataFrame([(s, day(d), p) for s, d, p in [
        ("A", "2023-03-30", 10.0), ("A", "2023-04-03", 99.0), ("A", "2023-04-28", 12.0), ("A", "2023-04-29", 0.0), ("A", "2023-06-30", 13.0),
        ("B", "2023-03-31", 20.0), ("B", "2023-04-28", 10.0), ("B", "2023-05-31", 15.0)]], PRICES)
    holders = spark.createDataFrame([(s, h, day(d), n) for s, h, d, n in [
        ("A", "Fund", "2023-01-31", 7), ("A", "Fund", "2023-03-31", 100), ("A", "Fund", "2023-04-01", 5000), ("B", "Fund", "2023-03-31", 10),
        ("B", "None left", "2023-02-01", 5), ("B", "None left", "2023-03-01", 0)]], "symbol string, holder string, date date, shares bigint")
    rows = {(r.holder, str(r.month)): (r.banks, r.start_value, r.end_value, r.ret) for r in portfolio_returns(holders, prices).collect()}
    assert rows == {("Fund", "2023-04-01"): (2, 1200.0, 1300.0, pytest.approx(1 / 12)), ("Fund", "2023-05-01"): (1, 100.0, 150.0, 0.5)}


def test_track_record_matches_a_day_by_day_count(spark):
    dates = [day("2023-01-02") + dt.timedelta(i) for i in range(12)]
    closes = {("A", d): 10.0 + i % 4 for i, d in enumerate(dates)} | {("B", d): 30.0 - i for i, d in enumerate(dates) if i != 5}
    closes["B", dates[8]] = 0.0
    calls = [("A", "F", dates[0] - dt.timedelta(9), "up"), ("A", "F", dates[3], "main"), ("A", "F", dates[4], "down"), ("A", "F", dates[7], "up"),
             ("B", "F", dates[2], "up"), ("B", "G", dates[10], "down"), ("B", "H", dates[11], "up"), ("C", "F", dates[1], "up")]
    prices = spark.createDataFrame([(*key, close) for key, close in closes.items()], PRICES)
    fundamentals = spark.createDataFrame([("A", 100), ("B", 50)], "symbol string, shares_issued bigint")
    ratings = spark.createDataFrame(calls, "symbol string, firm string, date date, action string")
    index = {r.date: r.ret for r in market_index(prices, fundamentals).collect()}
    want = {}
    for firm in "FGH":
        for symbol in "AB":
            for before, now in zip(dates, dates[1:]):
                known = [(d, action) for s, f, d, action in calls if (s, f) == (symbol, firm) and d <= before and action != "main"]
                if known and closes.get((symbol, before), 0) > 0 and closes.get((symbol, now), 0) > 0:
                    want.setdefault((firm, max(known)[1]), []).append((symbol, closes[symbol, now] / closes[symbol, before] - 1, index[now]))
    rows = {(r.firm, r.action): r for r in track_record(ratings, prices, fundamentals).collect()}
    assert rows.keys() == want.keys() == {("F", "up"), ("F", "down"), ("G", "down")}
    for key, days in want.items():
        assert (rows[key].banks, rows[key].bank_days) == (len({s for s, _, _ in days}), len(days))
        assert rows[key].mean_ret == pytest.approx(sum(r for _, r, _ in days) / len(days))
        assert rows[key].mean_index_ret == pytest.approx(sum(i for _, _, i in days) / len(days))
