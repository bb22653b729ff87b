"""Field mappings, typed copies and failing checks on single rows made up for the tests."""

import datetime as dt
import json

import pytest

from tests.payloads import at, capture, frame, info
from tickerforge.operators.quality import DataQualityError
from tickerforge.plans import bronze, extract, landing, silver
from tickerforge.plans.checks import run_suite
from tickerforge.sources.raw import envelope
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import ENVELOPE_SCHEMA, table_path
from tickerforge.specs import ENTITIES, FUNDAMENTALS, HOLDERS

FIGURES = info(totalAssets=10.0, totalDebt=None, capitalExpenditures=-3.0, sharesOutstanding=2.5e9)


def test_balance_sheet_figures_reach_landing_and_raw(spark):
    captures = frame(spark, [capture(1, 1, at(0), "AAA", FIGURES)])
    record = extract.fundamentals_records(captures).first()
    assert (record.assets, record.debt, record.invested_capital, record.shares_issued) == (10.0, None, -3.0, 2.5e9)
    table = landing.load_runs(captures).tables[FUNDAMENTALS.name]
    assert table.select("symbol", "assets", "debt", "invested_capital", "shares_issued").first() == ("AAA", 10.0, None, -3.0, 2.5e9)
    raw = envelope(table, FUNDAMENTALS, dt.datetime(2024, 1, 1)).first()
    assert json.loads(raw._airbyte_data) == {"id": 1, "symbol": "AAA", "assets": 10.0, "debt": None, "invested_capital": -3.0, "shares_issued": 2.5e9}
    assert len(raw._airbyte_raw_id) == 36 and raw._airbyte_extracted_at == dt.datetime(2024, 1, 1) and raw._airbyte_loaded_at is None


def test_fundamentals_get_typed_copies(spark):
    text = '{"symbol":"A","assets":10,"debt":2.5,"invested_capital":null,"shares_issued":2.81534E9}'
    row = silver.build_silver(spark.createDataFrame([("r", text, at(0), None)], ENVELOPE_SCHEMA), FUNDAMENTALS).first()
    assert tuple(row) == ("A", 10.0, 2.5, 0.0, 2815340000, 10.0, 2.5, 0.0, 2815340000)
    assert [type(v) for v in row[5:]] == [float, float, float, int]


def test_bronze_is_published_as_a_view(spark, tmp_path):
    spark.createDataFrame([("r", '{"holder":"Fund"}', at(0), None)], ENVELOPE_SCHEMA).write.parquet(table_path(str(tmp_path), HOLDERS.raw_table))
    bronze.bronze_holders(spark, str(tmp_path))
    assert spark.sql("SELECT * FROM bronze_holders").collect() == [("", "Fund", 0, 0.0, "")]


def test_a_failed_check_fails_the_run_after_its_report_is_stored(spark):
    store = TableStore(spark, fresh_folder(spark, "suite"))
    tables = {e.silver_model: silver.empty_silver(spark, e) for e in ENTITIES.values()}
    twice = spark.createDataFrame([("A", None), ("A", "x")], "symbol string, industry string")
    profiles = tables["silver_basic_info"]
    tables["silver_basic_info"] = twice.join(profiles.drop("industry"), "symbol", "left").select(*profiles.columns).fillna("", ["sector", "country"]).fillna(0, ["employee_count"])
    with pytest.raises(DataQualityError, match=r"2 data checks failed"):
        run_suite(spark, store, tables)
    failed = {(r.column_name, r.test): r.failures for r in store.read("data_quality_report").where("NOT passed").collect()}
    assert failed == {("industry", "not_null"): 1, ("symbol", "unique"): 1}
