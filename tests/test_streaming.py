import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tickerforge.plans.gold import summarize_by_bank
from tickerforge.plans.silver import build_silver
from tickerforge.sources.replay import slice_in_order, slices_glob, write_slice
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.plans.landing import load_runs
from tickerforge.sources.tables import ENVELOPE_SCHEMA, PAYLOAD_SCHEMA, read_payloads, read_raw
from tickerforge.specs import ENTITIES, PRICE_DATA
from tickerforge.streaming import payloads, prices


def feed(spark, df, parts):
    folder = fresh_folder(spark, "feed")
    for i, s in enumerate(slice_in_order(df, parts)):
        write_slice(s, folder, i)
    return folder


def test_streamed_silver_and_gold_equal_batch_results(spark, odd):
    raw = read_raw(spark, odd, PRICE_DATA.raw_table)
    folder = feed(spark, raw, 5)
    work = fresh_folder(spark, "stream")
    store = TableStore(spark, work)
    prices.run_refresh(spark, slices_glob(folder), store, os.path.join(work, "_ck"))
    assert len(store.versions(prices.SILVER_STATE)) == 5
    batch_silver = build_silver(raw, PRICE_DATA)
    assert_same_rows(prices.stored_silver(store).collect(), batch_silver.collect())
    assert_same_rows(prices.stored_gold(store).collect(), summarize_by_bank(batch_silver).collect(),
                     abs_tol=0.010001)


def test_restart_drill_gives_uninterrupted_result(spark, odd):
    got = prices.stream_restart_recovery(spark, odd).collect()
    want = summarize_by_bank(build_silver(read_raw(spark, odd, PRICE_DATA.raw_table), PRICE_DATA)).collect()
    assert_same_rows(got, want, abs_tol=0.010001)


def test_restart_drill_keeps_batch_silver(spark, odd):
    got = prices.stream_restart_recovery_silver(spark, odd).collect()
    want = build_silver(read_raw(spark, odd, PRICE_DATA.raw_table), PRICE_DATA).collect()
    assert_same_rows(got, want)


def test_replayed_batch_changes_nothing(spark, odd):
    raw = read_raw(spark, odd, PRICE_DATA.raw_table)
    store = TableStore(spark, fresh_folder(spark, "replay"))
    handler = prices.PriceRefresh(store)
    handler(raw, 0)
    first = sorted(tuple(r) for r in prices.stored_gold(store).collect())
    handler(raw, 0)
    handler(raw.where(F.col("_airbyte_raw_id") < "8"), 1)
    assert sorted(tuple(r) for r in prices.stored_gold(store).collect()) == first


def test_replay_after_stored_silver_reads_no_envelope(spark, odd, monkeypatch):
    """The batch stopped between silver and gold; its replay makes the same gold from the silver that is stored."""
    raw = read_raw(spark, odd, PRICE_DATA.raw_table)
    read, keep = [], prices.typed_bronze
    monkeypatch.setattr(prices, "typed_bronze", lambda *args: read.append(args) or keep(*args))
    store = TableStore(spark, fresh_folder(spark, "replay"))
    handler = prices.PriceRefresh(store, interrupt_batch=0)
    with pytest.raises(prices.RefreshInterrupted):
        handler(raw, 0)
    assert len(read) == 1 and not store.exists(prices.GOLD_BY_BANK)
    handler(raw, 0)
    assert len(read) == 1 and len(store.versions(prices.SILVER_STATE)) == 1
    assert_same_rows(prices.stored_gold(store).collect(), summarize_by_bank(build_silver(raw, PRICE_DATA)).collect(), abs_tol=0.010001)


def test_replay_of_a_batch_without_usable_rows(spark):
    """Envelopes made up for the test: a null text fails the batch each time, and a bar of another year stores nothing."""
    store = TableStore(spark, fresh_folder(spark, "replay"))
    handler = prices.PriceRefresh(store)
    envelope = lambda text: spark.createDataFrame([("a", text, dt.datetime(2024, 1, 2), None)], ENVELOPE_SCHEMA)
    for _ in range(2):
        with pytest.raises(Exception, match="invalid price_data date"):
            handler(envelope(None), 0)
        handler(envelope('{"symbol": "A", "date": "2020-01-02"}'), 1)
    assert not store.exists(prices.SILVER_STATE) and not store.exists(prices.GOLD_BY_BANK)


def test_streamed_captures_give_the_batch_landing_tables(spark, odd):
    captures = read_payloads(spark, odd)
    folder = feed(spark, captures, 3)
    work = fresh_folder(spark, "ingest")
    store = TableStore(spark, work)
    got = payloads.ingest_payloads(spark, slices_glob(folder), store, os.path.join(work, "_ck"), finished=True)
    want = load_runs(captures).tables
    for name, entity in ENTITIES.items():
        values = [n for n, _ in entity.landing_columns if n != "id"]
        assert_same_rows(got[name].select(*values).collect(), want[name].select(*values).collect())
        if entity.has_id:
            ids = got[name].select("id")
            assert ids.distinct().count() == ids.count()


def test_complete_runs_wait_for_a_later_run(spark):
    rows = [(1, "2024-01-01 10:00:00"), (1, "2024-01-01 10:00:05"), (2, "2024-01-01 11:00:00"),
            (3, "2024-01-01 12:00:00"), (3, "2024-01-01 11:59:59")]
    pending = spark.createDataFrame(rows, "run_id bigint, t string").selectExpr("run_id", "timestamp(t) AS captured_at")
    assert sorted(r.run_id for r in payloads.complete_runs(pending).collect()) == [1, 2]
    assert sorted(r.run_id for r in payloads.complete_runs(pending, finished=True).collect()) == [1, 2, 3]
    assert payloads.complete_runs(pending.where("run_id = 3")).count() == 0


def test_restarted_ingest_loads_every_file_and_whole_runs_only(spark, monkeypatch):
    """Three drains of one checkpoint; the landing load itself is replaced by a list of what it is given."""
    monkeypatch.setattr(payloads, "create_landing", lambda spark, store: None)
    monkeypatch.setattr(payloads, "run_landing_load",
                        lambda spark, captures, store, mark: store.write("given", captures.select("run_id", "capture_id"), mark))
    monkeypatch.setattr(TableStore, "read_set", lambda *args: None)
    work = fresh_folder(spark, "restarts")
    store, folder = TableStore(spark, work), os.path.join(work, "_feed")
    given = []
    for i, part in enumerate([[(1, 10, 0), (1, 11, 1), (2, 20, 60)], [(2, 21, 61)], [(3, 30, 120)]]):
        rows = [{"run_id": run, "capture_id": capture, "captured_at": dt.datetime(2024, 1, 1) + dt.timedelta(minutes=at)}
                for run, capture, at in part]
        write_slice(spark.createDataFrame([tuple(row.get(f.name) for f in PAYLOAD_SCHEMA) for row in rows], PAYLOAD_SCHEMA), folder, i)
        payloads.ingest_payloads(spark, slices_glob(folder), store, os.path.join(work, "_ck"), finished=i == 2)
        given.append(sorted(r.capture_id for r in store.read_versions("given").collect()))
    assert given == [[10, 11], [10, 11], [10, 11, 20, 21, 30]]


def test_two_streams_share_a_store(spark, odd):
    """Both streams number their batches from 0; the second one's first batch must still be stored."""
    raw = read_raw(spark, odd, PRICE_DATA.raw_table).where(F.col("_airbyte_raw_id") < "4")
    store = TableStore(spark, fresh_folder(spark, "shared"))
    prices.PriceRefresh(store, stream="one")(raw.where(F.col("_airbyte_raw_id") < "1"), 0)
    before = prices.stored_gold(store).count()
    prices.PriceRefresh(store, stream="two")(raw, 0)
    assert len(store.versions(prices.GOLD_BY_BANK)) == 2
    assert prices.stored_gold(store).count() > before


@pytest.fixture(scope="module")
def backlog(spark, odd):
    """A base folder whose raw prices have arrived as three files."""
    base = fresh_folder(spark, "backlog")
    read_raw(spark, odd, PRICE_DATA.raw_table).repartition(3).write.parquet(f"{base}/{PRICE_DATA.raw_table}.parquet")
    return base


def batches_of(spark, monkeypatch, module, job, base):
    """The rows of a job and how many batches its stream has taken."""
    work = fresh_folder(spark, "batches")
    monkeypatch.setattr(module, "fresh_folder", lambda spark, name: work)
    rows = job(spark, base).collect()
    return rows, sum(name.isdigit() for name in os.listdir(os.path.join(work.removeprefix("file:"), "_checkpoint", "commits")))


def test_gold_refresh_takes_a_backlog_at_once(spark, backlog, monkeypatch):
    rows, batches = batches_of(spark, monkeypatch, prices, prices.stream_refresh_gold, backlog)
    assert rows and batches == 1


def test_silver_refresh_takes_a_backlog_at_once(spark, backlog, monkeypatch):
    rows, batches = batches_of(spark, monkeypatch, prices, prices.stream_silver_price_data, backlog)
    assert rows and batches == 1


def test_restart_drill_has_three_batches_whatever_the_files(spark, backlog, monkeypatch):
    rows, batches = batches_of(spark, monkeypatch, prices, prices.stream_restart_recovery, backlog)
    assert rows and batches == 3


def test_restart_drill_of_silver_has_three_batches_whatever_the_files(spark, backlog, monkeypatch):
    rows, batches = batches_of(spark, monkeypatch, prices, prices.stream_restart_recovery_silver, backlog)
    assert rows and batches == 3


def test_captures_of_many_files_are_loaded_at_once(spark, odd, monkeypatch):
    base = fresh_folder(spark, "backlog")
    read_payloads(spark, odd).repartition(3).write.parquet(f"{base}/provider_payloads.parquet")
    rows, batches = batches_of(spark, monkeypatch, payloads, payloads.payload_stream_ingest, base)
    assert rows and batches == 1


def test_slice_of_one_partition_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 200_000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    paths = [write_slice(part, str(tmp_path), i) for i, part in enumerate(slice_in_order(rows, 2))]
    ids = [{r.id for r in spark.read.parquet(path).collect()} for path in paths]
    assert ids[0] | ids[1] == set(range(200_000)) and max(ids[0]) < min(ids[1])
    assert all(len(list(Path(path).glob("*.parquet"))) > 1 for path in paths)
