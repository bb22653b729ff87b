"""Refreshes by month, and what they leave alone. All prices are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tickerforge.functions.numeric import exact_mean
from tickerforge.plans import months
from tickerforge.plans.gold import GOLD_BY_BANK, GOLD_BY_MONTH, summarize_by_bank
from tickerforge.plans.silver import build_silver
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import ENVELOPE_SCHEMA
from tickerforge.specs import PRICE_DATA

FIRST = [("A", "2024-01-02", 10.0), ("A", "2024-02-01", 11.0), ("B", "2024-02-01", 5.0), ("A", "2024-03-01", 12.0), ("A", "2025-01-02", 9.0)]
SECOND = [("A", "2024-01-02", 10.0), ("A", "2024-02-01", 11.5), ("B", "2024-02-02", 6.0), ("A", "2024-04-01", 13.0)]


def envelopes(spark, bars, hour):
    at = dt.datetime(2024, 5, 1, hour)
    rows = [(f"{hour}-{i}", json.dumps({"symbol": s, "date": d, "open": c, "high": c, "low": c, "close": c, "volume": 10}), at, None)
            for i, (s, d, c) in enumerate(bars)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def files(store, table):
    return {month: {f: os.stat(os.path.join(folder.removeprefix("file:"), f)).st_mtime_ns for f in os.listdir(folder.removeprefix("file:"))}
            for month, folder in store.month_folders(table).items()}


def test_only_changed_months_are_written(spark):
    store = TableStore(spark, fresh_folder(spark, "months"))
    first, second = envelopes(spark, FIRST, 1), envelopes(spark, SECOND, 2)
    months.refresh_months(spark, {PRICE_DATA.name: first}, store)
    before = {table: files(store, table) for table in (PRICE_DATA.silver_model, GOLD_BY_BANK, GOLD_BY_MONTH)}
    changes = months.refresh_months(spark, {PRICE_DATA.name: second}, store)
    after = {table: files(store, table) for table in before}
    for table in before:
        assert {m for m in after[table] if after[table][m] != before[table].get(m)} == {"2024-02-01", "2024-04-01"}
    report = {r.month.month: tuple(r)[2:] for r in months.month_report(store, changes).collect()}
    assert report == {1: (1, 0, 0), 2: (3, 1, 1), 3: (1, 0, 0), 4: (1, 1, 0)}

    whole = build_silver(first.unionByName(second), PRICE_DATA)
    assert sorted(store.read_months(PRICE_DATA.silver_model).collect()) == sorted(whole.collect())
    assert sorted(store.read_months(GOLD_BY_BANK).collect()) == sorted(summarize_by_bank(whole).collect())
    months.refresh_months(spark, {PRICE_DATA.name: second}, store)
    assert {table: files(store, table) for table in before} == after


def test_an_invalid_date_changes_no_table(spark):
    store = TableStore(spark, fresh_folder(spark, "months"))
    with pytest.raises(Exception, match="invalid price_data date"):
        months.refresh_months(spark, {PRICE_DATA.name: envelopes(spark, [("A", "2024-02-30", 1.0)], 1)}, store)
    assert store.month_folders(PRICE_DATA.silver_model) == {}


def test_means_of_huge_prices(spark):
    rows = spark.createDataFrame([(1, 1e21), (1, 3e21), (2, 9e19), (2, 9e19), (3, 0.1), (3, 0.3), (4, None)], "k int, x double")
    assert sorted(map(tuple, rows.groupBy("k").agg(exact_mean(F.col("x"))).collect())) == [(1, 2e21), (2, 9e19), (3, 0.2), (4, None)]
