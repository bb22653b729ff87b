import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.payloads import at, bar, capture, frame, info
from tickerforge.plans import extract, landing
from tickerforge.sources.store import TableStore, fresh_folder


def load(spark, rows):
    store = TableStore(spark, fresh_folder(spark, "landing-test"))
    landing.create_landing(spark, store)
    return landing.run_landing_load(spark, frame(spark, rows), store)


def table(result, name, cols):
    rows = (tuple(r) for r in result.tables[name].select(*cols).collect())
    return sorted(rows, key=lambda t: [(v is not None, v) for v in t])


def test_later_null_overwrites_and_rejected_run_changes_nothing(spark):
    rows = [
        capture(1, 10, at(0), "AAA", info(phone="111"), [bar("2024-02-28", 10.0)]),
        capture(2, 20, at(1), "AAA", info(phone=None), [bar("2024-02-28", 11.0)]),
        # A phone longer than 15 characters is refused; the whole run is rejected.
        capture(3, 30, at(2), "AAA", info(phone="0123456789012345"), [bar("2024-02-28", 99.0)]),
        capture(4, 30, at(2, 1), "BBB", info(), [bar("2024-02-28", 5.0)]),
    ]
    result = load(spark, rows)
    runs = {r.run_id: (r.accepted, r.violations) for r in result.runs.collect()}
    assert runs == {10: (True, 0), 20: (True, 0), 30: (False, 1)}
    assert table(result, "basic_info", ["symbol", "phone"]) == [("AAA", None)]
    assert table(result, "price_data", ["symbol", "close"]) == [("AAA", 11.0)]
    bad = result.constraint_violations.collect()
    assert [(r.entity, r.capture_id, r.rule) for r in bad] == [("basic_info", 3, "phone")]


def test_same_day_action_listed_later_wins(spark):
    actions = [("2024-02-10T16:00:00", "Firm", "Buy", "Hold", "up"),
               ("2024-02-10T09:00:00", "Firm", "Sell", "Hold", "down")]
    result = load(spark, [capture(1, 1, at(0), "AAA", info(), None, None, actions)])
    assert table(result, "upgrades_downgrades", ["firm", "date", "to_grade", "action"]) == [
        ("Firm", dt.date(2024, 2, 10), "Sell", "down")]


def test_null_holder_is_inserted_by_every_run(spark):
    holders = [("2024-01-31T00:00:00", None, 10, 100.0), ("2024-01-31T00:00:00", "Fund", 20, 200.0)]
    rows = [capture(1, 1, at(0), "AAA", info(), None, holders), capture(2, 2, at(1), "AAA", info(), None, holders)]
    result = load(spark, rows)
    assert table(result, "holders", ["holder", "shares"]) == [(None, 10), (None, 10), ("Fund", 20)]
    assert result.tables["holders"].select("id").distinct().count() == 3


def test_ids_keep_on_update_and_grow_with_runs(spark):
    rows = [
        capture(1, 1, at(0), "AAA", info(), [bar("2024-02-27", 1.0), bar("2024-02-28", 2.0)]),
        capture(2, 2, at(1), "AAA", info(), [bar("2024-02-28", 3.0), bar("2024-02-29", 4.0)]),
    ]
    result = load(spark, rows)
    got = {r.date: (r.id, r.first_run_id, r.close) for r in result.tables["price_data"].collect()}
    first = [got[dt.date(2024, 2, 27)][0], got[dt.date(2024, 2, 28)][0]]
    assert got[dt.date(2024, 2, 28)][1:] == (1, 3.0)
    assert got[dt.date(2024, 2, 29)][0] > max(first)
    assert len({v[0] for v in got.values()}) == 3


def test_second_load_keeps_stored_ids(spark):
    store = TableStore(spark, fresh_folder(spark, "landing-test"))
    landing.create_landing(spark, store)
    landing.run_landing_load(spark, frame(spark, [capture(1, 1, at(0), "AAA", info(), [bar("2024-02-27", 1.0)])]),
                             store)
    before = {r.date: r.id for r in store.read_set(landing.LANDING, "price_data").collect()}
    second = landing.run_landing_load(spark, frame(spark, [
        capture(2, 2, at(5), "AAA", info(), [bar("2024-02-27", 9.0), bar("2024-02-28", 2.0)])]), store)
    after = {r.date: (r.id, r.close) for r in second.tables["price_data"].collect()}
    assert after[dt.date(2024, 2, 27)] == (before[dt.date(2024, 2, 27)], 9.0)
    assert after[dt.date(2024, 2, 28)][0] > before[dt.date(2024, 2, 27)]


def test_upsert_equals_row_by_row_model(spark):
    rng = random.Random(5)
    rows, model, cid = [], {}, 0
    for run in range(1, 6):
        for sym in ("AAA", "BBB"):
            cid += 1
            hist = [bar(f"2024-02-{d:02d}", float(rng.randint(1, 50))) for d in sorted(rng.sample(range(1, 28), 4))]
            rows.append(capture(cid, run, at(run, cid), sym, info(), hist))
            for h in hist:
                model[(sym, dt.date.fromisoformat(h[0][:10]))] = h[4]
    result = load(spark, rows)
    got = {(r.symbol, r.date): r.close for r in result.tables["price_data"].collect()}
    assert got == model


def test_foreign_key_check_flags_orphans(spark):
    recs = landing.run_records(frame(spark, [capture(1, 1, at(0), "AAA", info(), [bar("2024-02-27", 1.0)])]))
    # Drop the run's profile records so that the bar has no profile anywhere.
    recs["basic_info"] = recs["basic_info"].where(F.lit(False))
    order = landing.run_order(frame(spark, [capture(1, 1, at(0), "AAA")]))
    fk = landing.foreign_key_violations(recs, order, landing.constraint_violations(recs)).collect()
    got = sorted(((r.entity, r.capture_id, r.pos) for r in fk), key=str)
    assert got == [("fundamentals", 1, None), ("price_data", 1, 0)]


def test_extract_window_and_local_dates(spark):
    hist = [("2022-12-30T00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 1),
            ("2023-01-01T00:00:00+09:00", 2.0, 2.0, 2.0, 2.0, 2),
            ("2024-12-30T00:00:00+05:30", 3.0, 3.0, 3.0, 3.0, 3),
            ("2024-12-31T00:00:00-05:00", 4.0, 4.0, 4.0, 4.0, 4)]
    got = extract.price_records(frame(spark, [capture(1, 1, at(0), "AAA", info(), hist)])).collect()
    assert [(r.pos, r.date) for r in got] == [(1, "2023-01-01"), (2, "2024-12-30")]


def test_bad_bar_date_fails_extraction(spark):
    hist = [("2024-02-30T00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 1)]
    with pytest.raises(Exception, match="invalid bar date"):
        extract.price_records(frame(spark, [capture(1, 1, at(0), "AAA", info(), hist)])).collect()


def test_bad_action_date_drops_only_that_section(spark):
    actions = [("2024-02-10T16:00:00", "F1", "Buy", "", "init"), ("2024-02-31T09:00:00", "F2", "Buy", "", "init"),
               (None, "F3", "Buy", "", "init")]
    holders = [("2024-01-31T00:00:00", "Fund", 20, 200.0)]
    df = frame(spark, [capture(1, 1, at(0), "AAA", None, [bar("2024-02-27", 1.0)], holders, actions)])
    assert extract.rating_records(df).count() == 0
    assert extract.holder_records(df).count() == 1
    errs = [tuple(r) for r in extract.section_errors(df).collect()]
    assert errs == [(1, "AAA", "upgrades_downgrades", 2)]
    prof = extract.basic_info_records(df).first()
    assert prof.industry is None and prof.symbol == "AAA"


def test_run_history_counts_inserted_and_updated_keys(spark):
    holders = [("2024-01-31T00:00:00", None, 10, 100.0), ("2024-01-31T00:00:00", "Fund", 20, 200.0)]
    rows = [
        capture(1, 1, at(0), "AAA", info(), [bar("2024-02-27", 1.0), bar("2024-02-28", 2.0)], holders),
        capture(2, 2, at(1), "AAA", info(), [bar("2024-02-28", 3.0), bar("2024-02-29", 4.0)], holders),
        # Made-up symbol longer than 10 characters: run 3 is rejected and counts nothing.
        capture(3, 3, at(2), "ABCDEFGHIJKL", info(), [bar("2024-02-27", 5.0)]),
        capture(4, 4, at(3), "BBB", info(), None),
    ]
    result = load(spark, rows)
    got = {(r.run_id, r.table_name): (r.inserted, r.updated)
           for r in landing.run_history(result.records, result.runs, result.stored).collect()}
    assert got[(1, "price_data")] == (2, 0)
    assert got[(2, "price_data")] == (1, 1)
    assert got[(1, "holders")] == (2, 0)
    assert got[(2, "holders")] == (1, 1)
    assert got[(1, "basic_info")] == (1, 0)
    assert got[(2, "basic_info")] == (0, 1)
    assert got[(4, "basic_info")] == (1, 0)
    assert got[(4, "price_data")] == (0, 0)
    assert {run for run, _ in got} == {1, 2, 4}
    assert len(got) == 15


def test_run_history_counts_stored_keys_as_existing(spark):
    store = TableStore(spark, fresh_folder(spark, "landing-test"))
    landing.create_landing(spark, store)
    landing.run_landing_load(spark, frame(spark, [capture(1, 1, at(0), "AAA", info(), [bar("2024-02-27", 1.0)])]),
                             store)
    second = landing.run_landing_load(spark, frame(spark, [
        capture(2, 2, at(5), "AAA", info(), [bar("2024-02-27", 9.0), bar("2024-02-28", 2.0)])]), store)
    got = {(r.run_id, r.table_name): (r.inserted, r.updated)
           for r in landing.run_history(second.records, second.runs, second.stored).collect()}
    assert got[(2, "price_data")] == (1, 1)
    assert got[(2, "basic_info")] == (0, 1)
