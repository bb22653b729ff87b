"""What runs change in landing, and the good captures of rejected runs. All captures are made up for the tests."""

import datetime as dt
import json

from tests.payloads import at, bar, capture, frame, info
from tickerforge.plans import landing, landing_changes, pipeline, quarantine
from tickerforge.plans.gold import GOLD_BY_BANK
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import ENVELOPE_SCHEMA, table_path
from tickerforge.specs import ENTITIES, PRICE_DATA

HOLDERS = [("2024-01-31T00:00:00", None, 10, 100.0), ("2024-01-31T00:00:00", "Fund", 20, float("nan"))]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refresh_follows_the_rows_that_runs_change(spark):
    day = lambda month, n: dt.date(2024, month, n)
    first = [capture(1, 1, at(0), "AAA", info(), [bar("2024-02-28", 2.0), bar("2024-03-01", 1.0)], HOLDERS),
             capture(2, 2, at(1), "AAA", info(), [bar("2024-02-28", 3.0), bar("2024-03-01", 1.0)], HOLDERS)]
    store = TableStore(spark, fresh_folder(spark, "changes"))
    found = landing_changes.refresh_after_load(spark, frame(spark, first), store)
    assert rows_of(found) == sorted([
        (1, "basic_info", "AAA", None, None, "insert"), (1, "fundamentals", "AAA", None, None, "insert"),
        (1, "price_data", "AAA", day(2, 28), None, "insert"), (1, "price_data", "AAA", day(3, 1), None, "insert"),
        (1, "holders", "AAA", day(1, 31), None, "insert"), (1, "holders", "AAA", day(1, 31), "Fund", "insert"),
        (2, "price_data", "AAA", day(2, 28), None, "update"), (2, "holders", "AAA", day(1, 31), None, "insert")], key=str)

    tables = [*(e.silver_model for e in ENTITIES.values()), *(e.raw_table for e in ENTITIES.values()), GOLD_BY_BANK]
    before = {t: store.versions(t) for t in tables}
    same = [capture(3, 3, at(2), "AAA", info(), first[1][5], HOLDERS[1:])]
    assert landing_changes.refresh_after_load(spark, frame(spark, same), store).isEmpty()
    assert {t: store.versions(t) for t in tables} == before

    months = store.month_folders(PRICE_DATA.silver_model)
    later = [capture(4, 4, at(3), "AAA", info(), [bar("2024-02-28", 3.0), bar("2024-03-01", 7.0), bar("2024-03-04", 8.0)])]
    found = landing_changes.refresh_after_load(spark, frame(spark, later), store)
    assert rows_of(found) == [(4, "price_data", "AAA", day(3, 1), None, "update"), (4, "price_data", "AAA", day(3, 4), None, "insert")]
    assert store.read(PRICE_DATA.raw_table).count() == 2
    assert {m for m, f in store.month_folders(PRICE_DATA.silver_model).items() if months.get(m) != f} == {"2024-03-01"}

    whole = TableStore(spark, fresh_folder(spark, "changes"))
    gold = pipeline.hourly_run(spark, frame(spark, first + same + later), whole)
    assert rows_of(store.read_months(PRICE_DATA.silver_model)) == rows_of(whole.read(PRICE_DATA.silver_model))
    assert rows_of(store.read_months(GOLD_BY_BANK)) == rows_of(gold)


def test_good_captures_of_rejected_runs_never_replace_later_values(spark):
    rows = [capture(1, 10, at(0), "AAA", info(), [bar("2024-02-27", 1.0)]), capture(2, 10, at(0, 1), "CCC", info(), [bar("2024-02-27", 1.0)]),
            capture(3, 20, at(1), "AAA", info(city="Old"), [bar("2024-02-27", 5.0), bar("2024-02-28", 6.0)], HOLDERS),
            # A phone longer than 15 characters is refused, and with it the run.
            capture(4, 20, at(1, 1), "BBB", info(phone="0123456789012345"), [bar("2024-02-27", 5.0)]),
            capture(5, 20, at(1, 2), "CCC", info(), [bar("2024-02-27", 2.0)]),
            capture(6, 30, at(2), "AAA", info(city="New"), [bar("2024-02-27", 9.0)])]
    store = TableStore(spark, fresh_folder(spark, "replay"))
    load = landing.run_landing_load(spark, frame(spark, rows), store)
    after = landing_changes.replay_rejected(frame(spark, rows), store, load)
    report = {r.table_name: tuple(r)[1:] for r in landing_changes.replay_report(load.tables, after).collect()}
    assert report == {"basic_info": (2, 0, 0, 2), "price_data": (2, 1, 1, 3), "fundamentals": (2, 0, 0, 2), "holders": (0, 2, 0, 2),
                      "upgrades_downgrades": (0, 0, 0, 0)}
    assert [(r.capture_id, r.rules) for r in store.read(landing_changes.QUARANTINE).collect()] == [(4, ["basic_info.phone"])]

    clean = landing.run_landing_load(spark, frame(spark, rows[:3] + rows[4:]), TableStore(spark, fresh_folder(spark, "replay")))
    for name, table in after.items():
        columns = [c for c in landing.landing_columns(ENTITIES[name], table).columns if c != "id"]
        # Compared as text, in which NaN equals NaN.
        assert str(rows_of(table.select(*columns))) == str(rows_of(clean.tables[name].select(*columns)))
    old, new = ({(r.symbol, r.date): r.id for r in t["price_data"].collect()} for t in (load.tables, after))
    assert old.items() <= new.items() and len(set(new.values())) == 3
    again = landing_changes.replay_rejected(frame(spark, rows), store, load)
    assert {r[2:4] for r in landing_changes.replay_report(after, again).collect()} == {(0, 0)}


def test_quarantined_rows_leave_room_for_older_ones(spark, tmp_path):
    price = {"symbol": "A", "date": "2024-01-02", "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "volume": 5}
    texts = [json.dumps(price), json.dumps(price | {"open": None, "close": "7"}), json.dumps(price | {"date": "2024-02-30"}), "no json",
             json.dumps(price | {"open": 0, "volume": "12.0", "date": "2024-01-03"}), json.dumps(price | {"date": "", "volume": "x"})]
    for name, entity in ENTITIES.items():
        rows = [(f"r{i}", text, at(i), None) for i, text in enumerate(texts)] if name == PRICE_DATA.name else []
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(table_path(str(tmp_path), entity.raw_table))
    found = quarantine.quarantine_raw_rows(spark, str(tmp_path))
    assert rows_of(found.drop("table_name")) == sorted([
        ("r1", "open_price", "missing"), ("r1", "close_price", "invalid"), ("r2", "date", "invalid"), ("r5", "date", "invalid"),
        ("r5", "volume", "invalid"), *[("r3", c, "missing") for c in PRICE_DATA.not_null]], key=str)
    assert {r.table_name for r in found.collect()} == {"price_data"}


def test_quarantine_parses_each_envelope_once(spark, tmp_path, monkeypatch):
    """Rows that pass are read from a stored table, not parsed again for every checked value."""
    for entity in ENTITIES.values():
        spark.createDataFrame([("r", "no json", at(0), None)], ENVELOPE_SCHEMA).write.parquet(table_path(str(tmp_path), entity.raw_table))
    given = {}
    monkeypatch.setattr(quarantine, "refresh_from_raw", lambda spark, passing, store, **options: given.update(passing))
    quarantine.quarantine_raw_rows(spark, str(tmp_path))
    assert given.keys() == ENTITIES.keys()
    assert not any("from_json" in rows._jdf.queryExecution().optimizedPlan().toString() for rows in given.values())


def test_only_envelopes_with_an_unclear_float_are_parsed_as_text_again(spark):
    """The texts are made up for the test; each is given with the problems of its four prices."""
    price = {"symbol": "A", "date": "2024-01-02", "open": 1.0, "high": 1, "low": -0.5, "close": 1e3, "volume": 5}
    text, opened = json.dumps(price), lambda value: json.dumps(price).replace('"open": 1.0', f'"open": {value}')
    problems = {text: [], opened("null"): ["missing"], opened('"1"'): ["invalid"], opened("true"): ["invalid"], opened('{"a": 1}'): ["invalid"],
                opened("[1]"): ["invalid"], opened('1, "open": null'): ["missing"], opened('null, "open": 1'): [], text + " x": ["missing"] * 4,
                text[:-1]: ["missing"] * 4, "[]": ["missing"] * 4, "": ["missing"] * 4, None: ["missing"] * 4}
    raw = spark.createDataFrame([("r", given, at(0), None) for given in problems for _ in range(2)], ENVELOPE_SCHEMA)
    found = quarantine.with_problems(raw, PRICE_DATA)
    rows = [(r._airbyte_data, [p.reason for p in r.problems if p.column_name.endswith("_price")]) for r in found.collect()]
    assert len(rows) == 2 * len(problems) and all(problems[given] == reasons for given, reasons in rows)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2 and plan.count("THEN from_json") == 1


def test_stored_parts_without_failing_rows_are_skipped(spark, tmp_path, monkeypatch):
    for entity in ENTITIES.values():
        spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(table_path(str(tmp_path), entity.raw_table))
    written, keep = {}, TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, name, df, *rest: written.update({name: df}) or keep(self, name, df, *rest))
    monkeypatch.setattr(quarantine, "refresh_from_raw", lambda *args, **options: None)
    quarantine.quarantine_raw_rows(spark, str(tmp_path))
    plans = [df._jdf.queryExecution().executedPlan().toString() for name, df in written.items() if name.startswith("quarantine_")]
    assert len(plans) == len(ENTITIES) and all("EqualTo(fails,true)" in plan for plan in plans)
