"""Compacted raw tables against a row-by-row model and by the silver tables they give. Made-up envelopes."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickerforge.plans.compaction import changing_envelopes, compact_raw_layer
from tickerforge.plans.silver import build_silver
from tickerforge.sources.tables import ENVELOPE_SCHEMA, read_raw
from tickerforge.specs import BASIC_INFO, ENTITIES


def at(minutes):
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def profile(raw_id, minutes, symbol, city):
    return raw_id, json.dumps({"symbol": symbol, "city": city}), at(minutes), None


def test_only_envelopes_that_change_a_value_stay(spark):
    rows = [profile("a", 0, "AAA", "Oslo"), profile("b", 5, "AAA", "Oslo"),        # a re-read within the hour
            profile("c", 130, "AAA", "Oslo"),                                      # a re-read two hours later
            profile("d", 131, "AAA", "Bergen"), profile("d", 131, "AAA", "Bergen"),  # a change, loaded twice
            profile("e", 400, "AAA", "Oslo"), profile("f", 401, "AAA", "oslo"),    # back again, then another case
            profile("g", 3, "BBB", None), profile("h", 70, "BBB", ""),             # both read as ''
            ("i", "not json", at(1), None), ("j", None, at(2), None)]              # both read as defaults
    raw = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    kept = changing_envelopes(raw, BASIC_INFO)
    assert kept.schema.names == ENVELOPE_SCHEMA.names
    assert sorted(r[0] for r in kept.collect()) == ["a", "d", "e", "f", "g", "i"]
    assert changing_envelopes(raw.limit(0), BASIC_INFO).isEmpty()


@pytest.mark.parametrize("name", sorted(ENTITIES))
def test_compacted_tables_give_the_same_silver_at_any_time(spark, odd, name):
    entity = ENTITIES[name]
    raw = read_raw(spark, odd, entity.raw_table)
    kept = changing_envelopes(raw, entity).checkpoint()
    assert 0 < kept.count() < raw.count()
    assert changing_envelopes(kept, entity).count() == kept.count()
    for until in (dt.datetime(2024, 2, 1), dt.datetime(2030, 1, 1)):
        one, two = (build_silver(df.where(F.col("_airbyte_extracted_at") < F.lit(until)), entity, dates_checked=True) for df in (raw, kept))
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_all_five_tables_are_listed(spark, odd):
    assert {r[0] for r in compact_raw_layer(spark, odd).select("table_name").distinct().collect()} == set(ENTITIES)
