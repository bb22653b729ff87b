"""Streaming refresh of silver prices and the per-bank monthly summary.

Raw price envelopes arrive as files.  Each micro-batch is handled in
``foreachBatch``:

1. parse and validate the batch (an invalid date fails the query), keep
   2023-2024, and reduce it to the latest envelope per (symbol, date);
2. merge it into the stored silver state of the months it has bars of, keeping
   per key whichever envelope is latest by (extraction time, raw id), so a late,
   older envelope changes nothing and an envelope seen twice counts once;
3. recompute gold for those months alone.

Silver state and gold are stored by month: files of other months stay as they
are.

Every write of silver state and gold carries the mark of its micro-batch.  A
batch replayed after a crash finds what it has written in place and writes the
rest, without reading its envelopes again once their silver is stored; merging
the same envelopes twice would change nothing either.
Streaming aggregates are not used for gold: a revised price would be counted
twice and a watermark would drop late revisions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.functions.dates import month_start
from tickerforge.operators.latest import latest_per_key
from tickerforge.operators.merge import merge_latest
from tickerforge.plans.gold import GOLD_BY_BANK, order_bank_months, summarize_by_bank
from tickerforge.plans.silver import ORDER, empty_silver, finish_silver, typed_bronze
from tickerforge.sources.replay import slice_in_order, slices_glob, write_slice
from tickerforge.sources.store import TableStore, batch_mark, fresh_folder
from tickerforge.sources.tables import ENVELOPE_SCHEMA, read_raw, read_stream, table_path
from tickerforge.specs import PRICE_DATA

SILVER_STATE = "silver_price_state"
KEY = list(PRICE_DATA.silver_key)


class RefreshInterrupted(RuntimeError):
    """Raised by a recovery drill inside a micro-batch."""


class PriceRefresh:
    """The ``foreachBatch`` handler of the price refresh.

    ``interrupt_batch`` makes the handler stop once inside that batch, after
    silver is written and before gold is, as a recovery drill.
    """

    def __init__(self, store: TableStore, with_gold: bool = True, interrupt_batch: int | None = None,
                 stream: str = ""):
        self.store = store
        self.stream = stream
        self.with_gold = with_gold
        self.interrupt_batch = interrupt_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, mark = self.store, batch_mark(self.stream, batch_id)
        # A replayed batch that has stored its silver goes on with gold and does not read its envelopes again.
        months = store.replayed_months(SILVER_STATE, mark) or self.merge_silver(batch, mark)
        if self.interrupt_batch == batch_id:
            self.interrupt_batch = None
            raise RefreshInterrupted(f"recovery drill: stopped inside batch {batch_id}")
        if months and self.with_gold:
            silver = store.read_months(SILVER_STATE, months)
            store.write_months(GOLD_BY_BANK, summarize_by_bank(silver), F.col("month"), mark)

    def merge_silver(self, batch: DataFrame, mark: str) -> list[dt.date]:
        """Merge a batch into the stored silver months it has bars of; returns these months."""
        latest = finish_silver(latest_per_key(typed_bronze(batch, PRICE_DATA), KEY, ORDER), PRICE_DATA,
                               keep_order=True).persist()
        month = month_start(F.col("date"))
        try:
            months = [r[0] for r in latest.select(month).distinct().collect()]  # bounded by the calendar
            if months:
                state = merge_latest(self.store.read_months(SILVER_STATE, months), latest, KEY, ORDER)
                self.store.write_months(SILVER_STATE, state, month, mark)
            return months
        finally:
            latest.unpersist()


def run_refresh(spark: SparkSession, source: str, store: TableStore, checkpoint: str, with_gold: bool = True,
                max_files_per_trigger: int | None = 1, interrupt_batch: int | None = None) -> None:
    """Process every file available under ``source`` and stop (restartable from ``checkpoint``).

    Each batch rewrites the stored months it has bars of.  With None all files that have arrived form one batch, so that
    a backlog of many files rewrites them once.
    """
    stream = read_stream(spark, source, ENVELOPE_SCHEMA, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(PriceRefresh(store, with_gold, interrupt_batch, checkpoint))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stored_silver(store: TableStore) -> DataFrame:
    return store.read_months(SILVER_STATE, default=empty_silver(store.spark, PRICE_DATA)).select(*PRICE_DATA.silver_columns)


def stored_gold(store: TableStore) -> DataFrame:
    return order_bank_months(store.read_months(GOLD_BY_BANK, default=summarize_by_bank(empty_silver(store.spark, PRICE_DATA))))


# -- jobs ---------------------------------------------------------------------

def stream_silver_price_data(spark: SparkSession, base: str) -> DataFrame:
    """Silver prices maintained from the raw price stream; drained, it equals the batch silver table."""
    work = fresh_folder(spark, "stream-silver")
    store = TableStore(spark, work)
    run_refresh(spark, table_path(base, PRICE_DATA.raw_table), store, f"{work}/_checkpoint", with_gold=False,
                max_files_per_trigger=None)
    return stored_silver(store)


def stream_refresh_gold(spark: SparkSession, base: str) -> DataFrame:
    """Silver prices and the per-bank monthly summary kept current from the raw price stream."""
    work = fresh_folder(spark, "stream-gold")
    store = TableStore(spark, work)
    run_refresh(spark, table_path(base, PRICE_DATA.raw_table), store, f"{work}/_checkpoint", max_files_per_trigger=None)
    return stored_gold(store)


def restart_drill(spark: SparkSession, base: str, parts: int = 4) -> TableStore:
    """Run the streaming refresh with two stops and restarts from its checkpoint; return its store.

    The raw price table is replayed as ``parts`` slices in stored order.  The
    query drains the first half and stops; it is restarted after one more
    slice arrives and stopped inside its next batch (after silver, before
    gold); the final restart replays that batch and drains the rest.  What has
    arrived at a restart is one batch, however many files it has.
    """
    work = fresh_folder(spark, "stream-restart")
    store = TableStore(spark, work)
    feed = f"{work}/_feed"
    checkpoint = f"{work}/_checkpoint"
    slices = slice_in_order(read_raw(spark, base, PRICE_DATA.raw_table), parts)
    half = max(1, parts // 2)
    for i in range(half):
        write_slice(slices[i], feed, i)
    run_refresh(spark, slices_glob(feed), store, checkpoint, max_files_per_trigger=None)
    for i in range(half, min(half + 1, parts)):
        write_slice(slices[i], feed, i)
    try:
        run_refresh(spark, slices_glob(feed), store, checkpoint, max_files_per_trigger=None, interrupt_batch=1)
    except Exception as err:
        if "recovery drill" not in str(err):
            raise
    for i in range(half + 1, parts):
        write_slice(slices[i], feed, i)
    run_refresh(spark, slices_glob(feed), store, checkpoint, max_files_per_trigger=None)
    return store


def stream_restart_recovery(spark: SparkSession, base: str, parts: int = 4) -> DataFrame:
    """The per-bank monthly summary after the stop-and-restart drill; equals the uninterrupted result."""
    return stored_gold(restart_drill(spark, base, parts))


def stream_restart_recovery_silver(spark: SparkSession, base: str, parts: int = 4) -> DataFrame:
    """The stored silver prices after the stop-and-restart drill; equals the batch silver table."""
    return stored_silver(restart_drill(spark, base, parts))
