"""Standard names and the quote board on small tables that the tests make up."""

import datetime as dt
import json

from tests.payloads import at
from tickerforge.plans import names
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import ENVELOPE_SCHEMA, table_path
from tickerforge.specs import HOLDERS
from tickerforge.streaming import quotes


def write(spark, base, table, rows):
    """Envelopes of (hour of extraction, JSON fields)."""
    made = [(f"r{i}", json.dumps(fields), at(hour), None) for i, (hour, fields) in enumerate(rows)]
    spark.createDataFrame(made, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(base, table))


def test_names_get_one_spelling_and_equal_keys_merge(spark, tmp_path):
    base = str(tmp_path)
    held = lambda holder, shares, date="2024-03-31": {"symbol": "A", "holder": holder, "shares": shares, "value": 1.0, "date": date}
    write(spark, base, "raw_holders", [(5, held("X Trust Inc", 1)), (9, held("X TRUST, Inc. ", 2)), (1, held("X Trust Inc", 3, "2024-06-30")),
                                       (1, held("Té", 4)), (1, held("Te", 5)), (1, held("--", 6)), (1, held("", 7))])
    rating = {"symbol": "A", "firm": "b", "date": "2024-03-01", "action": "up"}
    write(spark, base, "raw_upgrades_downgrades", [(1, rating | {"from_grade": "Equal-weight", "to_grade": "Equal Weight"})])
    write(spark, base, "raw_basic_info", [(1, {"symbol": "A", "industry": "Banks"})])
    store = TableStore(spark, fresh_folder(spark, "names"))
    found = {(r.field, r.spelling): (r.standard, r.uses) for r in names.standardise(spark, base, store).collect()}
    assert found == {("holder", "X Trust Inc"): ("X Trust Inc", 2), ("holder", "X TRUST, Inc. "): ("X Trust Inc", 1), ("holder", "Té"): ("Té", 1),
                     ("holder", "Te"): ("Te", 1), ("holder", "--"): ("--", 1), ("holder", ""): ("", 1), ("firm", "b"): ("b", 1),
                     ("grade", "Equal Weight"): ("Equal Weight", 1), ("grade", "Equal-weight"): ("Equal Weight", 1), ("industry", "Banks"): ("Banks", 1)}
    stored = {(r.holder, r.date.month): r.shares for r in store.read(HOLDERS.silver_model).collect()}
    assert stored == {("X Trust Inc", 3): 2, ("X Trust Inc", 6): 3, ("Té", 3): 4, ("Te", 3): 5, ("--", 3): 6, ("", 3): 7}


def test_board_follows_late_and_corrected_bars_over_restarts(spark, tmp_path):
    base, store = str(tmp_path), TableStore(spark, fresh_folder(spark, "quotes"))
    bar = lambda symbol, date, close, high: {"symbol": symbol, "date": date, "open": 1, "high": high, "low": close / 2, "close": close, "volume": 1}

    def refresh():
        quotes.run_board(spark, table_path(base, "raw_price_data"), store, f"{store.root}/_checkpoint", 1)
        return {r.symbol: tuple(r)[1:] for r in quotes.current_board(store).collect()}

    write(spark, base, "raw_price_data", [(2, bar("A", "2024-01-03", 10.0, 90.0)), (2, bar("A", "2024-12-31", 20.0, 21.0)), (2, bar("B", "2024-05-01", 5.0, 0))])
    day = dt.date(2024, 12, 31)
    first = refresh()
    assert first == {"A": (day, 20.0, 1.0, 90.0, 5.0), "B": (dt.date(2024, 5, 1), 5.0, None, None, 2.5)}
    write(spark, base, "raw_price_data", [(3, bar("A", "2024-12-30", 16.0, 17.0)), (1, bar("A", "2024-12-31", 99.0, 99.0)), (2, bar("B", "2024-05-01", 5.0, 0))])
    assert refresh() == first | {"A": (day, 20.0, 0.25, 90.0, 5.0)}
    assert [r.symbol for r in store.read(quotes.BOARD).collect()] == ["A"]
    write(spark, base, "raw_price_data", [(4, bar("A", "2024-01-03", 10.0, 30.0)), (4, bar("A", "2024-01-02", 1.0, 500.0))])
    assert refresh() == first | {"A": (day, 20.0, 0.25, 30.0, 5.0)}
