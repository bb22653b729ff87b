import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.payloads import at, bar, capture, frame, info
from tickerforge.plans import gold, months, pipeline
from tickerforge.plans.checks import NOT_NULL_CHECKS, UNIQUE_CHECKS
from tickerforge.plans.silver import build_silver, store_silver, typed_bronze
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import ENVELOPE_SCHEMA, read_raw
from tickerforge.specs import BASIC_INFO, HOLDERS, PRICE_DATA, RATINGS

T = dt.datetime(2024, 5, 1, 12, 0, 0)


def envelopes(spark, rows):
    return spark.createDataFrame([(rid, data, T + dt.timedelta(minutes=m), None) for rid, data, m in rows],
                                 ENVELOPE_SCHEMA)


def test_latest_envelope_wins_even_with_a_null_price(spark):
    raw = envelopes(spark, [
        ("a", '{"symbol":"X","date":"2024-02-29","open":10.0,"close":11.0,"volume":5}', 0),
        ("b", '{"symbol":"X","date":"2024-02-29","open":null,"close":12.0,"volume":6.0}', 5),
        ("c", '{"symbol":"X","date":"2022-12-30","open":1.0,"close":1.0,"volume":1}', 9),
        ("d", '{"symbol":"X","date":"2024-03-01","open":1.0,"close":1.0,"volume":1}', 1),
        ("e", '{"symbol":"X","date":"2024-03-01","open":2.0,"close":2.0,"volume":2}', 1),
    ])
    got = sorted(tuple(r) for r in build_silver(raw, PRICE_DATA).collect())
    assert got == [("X", dt.date(2024, 2, 29), 0.0, 0.0, 0.0, 12.0, 6),
                   ("X", dt.date(2024, 3, 1), 2.0, 0.0, 0.0, 2.0, 2)]


@pytest.mark.parametrize("bad", ["2024-02-30", "2024", "", "24-01-01"])
def test_invalid_date_fails_before_anything_is_stored(spark, bad):
    raw = envelopes(spark, [("a", '{"symbol":"X","date":"%s","open":1.0}' % bad, 0),
                            ("b", '{"symbol":"X","date":"2024-01-02","open":1.0}', 0)])
    store = TableStore(spark, fresh_folder(spark, "silver-test"))
    with pytest.raises(Exception, match="invalid price_data date"):
        pipeline.refresh_from_raw(spark, {"price_data": raw}, store)
    assert not store.exists(PRICE_DATA.silver_model)


def test_silver_merge_replaces_keys_and_keeps_others(spark):
    store = TableStore(spark, fresh_folder(spark, "silver-test"))
    first = envelopes(spark, [("a", '{"symbol":"X","industry":"Banks"}', 0), ("b", '{"symbol":"Y"}', 0)])
    second = envelopes(spark, [("c", '{"symbol":"X","industry":" Regional Banking "}', 9)])
    store_silver(store, BASIC_INFO, build_silver(first, BASIC_INFO))
    returned = store_silver(store, BASIC_INFO, build_silver(second, BASIC_INFO))
    assert [r.symbol for r in returned.collect()] == ["X"]
    stored = {r.symbol: r.industry for r in store.read(BASIC_INFO.silver_model).collect()}
    assert stored == {"X": " Regional Banking ", "Y": ""}


def test_hourly_run_gold_matches_landing_prices_and_is_repeatable(spark):
    rows = [
        capture(1, 1, at(0), "AAA", info(), [bar("2023-01-03", 10.0), bar("2023-01-04", 10.5)]),
        capture(2, 1, at(0, 1), "BBB", info(), [bar("2023-01-03", 40.0)]),
        capture(3, 2, at(1), "AAA", info(), [bar("2023-01-04", 11.0), ("2023-01-05T00:00:00-05:00",
                                                                        float("nan"), 1.0, 1.0, 12.0, None)]),
    ]
    store = TableStore(spark, fresh_folder(spark, "hourly-test"))
    gold = pipeline.hourly_run(spark, frame(spark, rows), store).collect()
    assert [tuple(r) for r in gold] == [("AAA", dt.date(2023, 1, 1), 7.0, 11.0, 66.67),
                                        ("BBB", dt.date(2023, 1, 1), 40.0, 40.0, 100.0)]
    report = store.read("data_quality_report").collect()
    assert len(report) == sum(map(len, NOT_NULL_CHECKS.values())) + sum(map(len, UNIQUE_CHECKS.values())) == 30
    assert all(r.passed for r in report)
    silver_before = sorted(tuple(r) for r in store.read(PRICE_DATA.silver_model).collect())
    again = pipeline.hourly_run(spark, frame(spark, rows), store).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in gold]
    assert sorted(tuple(r) for r in store.read(PRICE_DATA.silver_model).collect()) == silver_before


def test_incremental_gold_equals_full_rebuild(spark, sf):
    got = months.gold_incremental_refresh(spark, sf).collect()
    want = gold.monthly_summary_by_bank(spark, sf).collect()
    assert_same_rows(got, want)


def test_schema_sync_follows_the_changed_model(spark, sf):
    df = pipeline.schema_sync_silver(spark, sf)
    assert "website" not in df.columns and "profile_as_of" in df.columns
    assert dict(df.dtypes)["employee_count"] == "int"
    first, second = (build_silver(raw, BASIC_INFO).select("symbol")
                     for raw in pipeline.split_by_extraction(read_raw(spark, sf, BASIC_INFO.raw_table)))
    assert_same_rows(df.where(F.col("profile_as_of").isNull()).select("symbol").collect(), first.subtract(second).collect())
    assert df.select("symbol").distinct().count() == df.count()


def test_year_filter_does_not_parse_the_text_again(spark):
    raw = spark.createDataFrame(spark.sparkContext.parallelize([]), ENVELOPE_SCHEMA)
    for entity in (PRICE_DATA, HOLDERS, RATINGS):
        plan = typed_bronze(raw, entity)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1
