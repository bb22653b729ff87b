"""Landing compared with silver. All captures and envelopes are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.payloads import at, bar, capture, frame, info
from tickerforge.plans.landing import create_landing, landing_columns, run_landing_load
from tickerforge.plans.reconciliation import reconcile, reconcile_landing_with_silver
from tickerforge.plans.silver import build_silver
from tickerforge.sources.raw import replicate
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import ENVELOPE_SCHEMA
from tickerforge.specs import ENTITIES


def test_each_key_is_counted_once(spark):
    bars = [bar("2024-02-28", 2.0), bar("2024-02-29", float("nan")), bar("2024-03-01", 1.0), bar("2022-12-30", 1.0)]
    holders = [("2024-01-31T00:00:00", None, 10, 100.0), ("2024-01-31T00:00:00", "", 10, 100.0), ("2024-01-31T00:00:00", "Fund", 20, float("nan"))]
    rows = [capture(1, 1, at(0), "AAA", info(phone=None, sharesOutstanding=10.5), bars, holders),
            capture(2, 1, at(0, 1), "BBB", info())]
    store = TableStore(spark, fresh_folder(spark, "reconcile"))
    create_landing(spark, store)
    landing = run_landing_load(spark, frame(spark, rows), store).tables
    raws = replicate({n: landing_columns(ENTITIES[n], df) for n, df in landing.items()}, dt.datetime(2024, 3, 2))
    silver = {n: build_silver(df, ENTITIES[n]) for n, df in raws.items()}
    counts = lambda: {(r[0], r[1]): tuple(r)[2:] for r in reconcile(landing, silver).collect()}
    alike = {("basic_info", "AAA"): (1, 0, 0, 0), ("basic_info", "BBB"): (1, 0, 0, 0), ("fundamentals", "AAA"): (1, 0, 0, 0),
             ("fundamentals", "BBB"): (1, 0, 0, 0), ("price_data", "AAA"): (3, 0, 0, 0), ("holders", "AAA"): (1, 0, 0, 0)}
    assert counts() == alike

    extra = [("x", json.dumps({"symbol": s, "date": d, "close": 9.0}), at(0), None) for s, d in [("AAA", "2024-03-04"), ("CCC", "2024-03-04")]]
    prices = silver["price_data"].where(F.col("date") != F.lit("2024-02-28").cast("date"))
    prices = prices.withColumn("volume", F.when(F.col("date") == F.lit("2024-03-01").cast("date"), 7).otherwise(F.col("volume")))
    silver["price_data"] = prices.unionByName(build_silver(spark.createDataFrame(extra, ENVELOPE_SCHEMA), ENTITIES["price_data"]))
    assert counts() == alike | {("price_data", "AAA"): (1, 1, 1, 1), ("price_data", "CCC"): (0, 0, 0, 1)}


def test_counts_add_up_on_the_tables(spark, sf):
    rows = reconcile_landing_with_silver(spark, sf).collect()
    assert {r.table_name for r in rows} == set(ENTITIES)
    assert len({(r.table_name, r.symbol) for r in rows}) == len(rows)
    assert all(r.same + r.differing + r.only_landing + r.only_silver > 0 for r in rows)
    assert sum(r.same for r in rows) > 0
