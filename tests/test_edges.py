"""Values at the edge of what the number helpers and reports must hold."""

from pyspark.sql import functions as F

from tests.payloads import T0, at, bar, capture, frame
from tickerforge.functions.json_fields import json_int, json_kind
from tickerforge.functions.numeric import exact_mean
from tickerforge.plans import audits
from tickerforge.plans.bronze import bronze
from tickerforge.plans.extract import price_records, universe
from tickerforge.plans.landing import row_counts, cascade_delete
from tickerforge.plans.prices import stale
from tickerforge.sources.tables import ENVELOPE_SCHEMA, read_raw
from tickerforge.specs import PRICE_DATA


def test_mean_of_very_large_volumes(spark):
    rows = spark.createDataFrame([(20_000_000_000_000_000,), (20_000_000_000_000_002,), (None,)], "volume bigint")
    assert rows.agg(exact_mean(F.col("volume"), whole=True)).first()[0] == 20_000_000_000_000_001.0
    assert rows.where("volume IS NULL").agg(exact_mean(F.col("volume"), whole=True)).first()[0] is None


def test_integers_are_cut_toward_zero_whatever_their_decimals(spark):
    rows = spark.createDataFrame([("1.9999999999",), ("-1.9999999999",), ("9223372036854775807",), ("2.81534E9",), ("x",)], "t string")
    assert [r[0] for r in rows.select(json_int(F.col("t"))).collect()] == [1, -1, 9223372036854775807, 2815340000, 0]


def test_empty_tables_count_zero_rows(spark):
    tables = {"full": spark.range(3), "empty": spark.range(0)}
    assert {r.table_name: r.n for r in row_counts(tables, "n").collect()} == {"full": 3, "empty": 0}


#: Texts made up for the test, and the symbol that each one holds.
TEXTS = {'{"symbol":"X"}': "X", '{"symbol":"X"} junk': "", '{"symbol":"X"},{"symbol":"Y"}': "", '[{"symbol":"X"}]': "",
         '{"symbol":"X"}]': "", '{"symbol":"X","symbol":"Y"}': "Y", "": "", "null": "", "7": "", ' {"symbol":"X"} ': "X", "{}": ""}


def envelopes(spark, texts):
    return spark.createDataFrame([(str(i), text, T0, None) for i, text in enumerate(texts)], ENVELOPE_SCHEMA)


def test_only_whole_json_objects_have_fields(spark):
    raw = envelopes(spark, TEXTS)
    assert [r.symbol for r in bronze(raw, PRICE_DATA).collect()] == [*TEXTS.values()]
    kinds = [r[0] for r in raw.select(json_kind(F.col("_airbyte_data"), "symbol")).collect()]
    assert kinds == ["string" if symbol else "missing" for symbol in TEXTS.values()]


def test_audits_read_each_table_once(spark, sf):
    raw = read_raw(spark, sf, PRICE_DATA.raw_table)
    for report in (audits.key_quality(raw, PRICE_DATA), audits.duplicates(raw, PRICE_DATA)):
        assert report._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_audits_of_an_empty_table(spark):
    raw = spark.createDataFrame([], ENVELOPE_SCHEMA)
    assert audits.duplicates(raw, PRICE_DATA).first()[1:] == (0, 0, 0, 0, 0)
    assert {r[2:] for r in audits.key_quality(raw, PRICE_DATA).collect()} == {(0, 0, 0, 0)}


def test_deleted_symbols_leave_every_table(spark):
    rows = spark.createDataFrame([("X",), ("Y",), (None,)], "symbol string")
    kept = cascade_delete({"some": rows, "all": rows.where("symbol = 'X'"), "none": rows.where("false")}, rows.where("symbol = 'X'"))
    assert {r.table_name: r.n for r in row_counts(kept, "n").collect()} == {"some": 2, "all": 0, "none": 0}


def test_bars_that_change_between_captures(spark):
    rows = [capture(1, 1, at(0), "X", history=[bar("2024-03-01", 10.0), bar("2024-02-29", 9.0)]),
            capture(2, 2, at(1), "X", history=[bar("2024-03-01", 11.0), bar("2024-02-29", 9.0)]),
            capture(3, 3, at(2), "X", history=[bar("2024-03-01", 10.0)])]
    got = audits.history_revisions(price_records(frame(spark, rows))).collect()
    assert [(r.symbol, str(r.date)[:10], *r[2:]) for r in got] == [("X", "2024-03-01", 2, 3, 10.0, 10.0)]


def test_tracked_symbols_and_stale_ones(spark):
    tracked = spark.createDataFrame([("X", None), ("Y", "2024-01-01"), ("Z", None)], "symbol string, removed_on string")
    captures = frame(spark, [capture(1, 1, at(0), "X"), capture(2, 1, at(0), "Y"), capture(3, 1, at(0), "x")])
    assert [r.symbol for r in universe(captures, tracked).collect()] == ["X"]
    prices = spark.sql("SELECT 'X' symbol, date'2024-03-01' date UNION ALL SELECT 'Y', date'2024-03-09'")
    got = {r.symbol: r.days_behind for r in stale(prices, tracked, "2024-03-09").collect()}
    assert got == {"X": 8, "Z": None}


def test_symbols_above_a_share_of_all_envelopes(spark):
    raw = envelopes(spark, ['{"symbol":"X"}'] * 3 + ['{"symbol":"Y"}'])
    assert [tuple(r) for r in audits.hot_symbols(raw, 0.5).collect()] == [("X", 3)]
