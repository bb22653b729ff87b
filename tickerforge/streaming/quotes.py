"""A live quote board: per bank the latest close, its daily return and the 52-week range.

Spark's state store keeps each bank's bars between micro-batches (at most one
per trading day of the silver years), so that a batch reads and changes only the
banks it has envelopes of.  Late and repeated envelopes and corrections of older
bars leave the board as if all envelopes had been there from the start.  Each
batch publishes the lines that changed, as a version of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickerforge.operators.latest import latest_per_key
from tickerforge.plans.silver import typed_bronze
from tickerforge.sources.store import TableStore, batch_mark, fresh_folder
from tickerforge.sources.tables import ENVELOPE_SCHEMA, read_stream, table_path
from tickerforge.specs import PRICE_DATA

BOARD = "quote_board"
LINE = "symbol string, date date, close_price double, ret double, high_52w double, low_52w double"
BAR = ["day", "micros", "raw_id", "close_price", "high_price", "low_price"]
STATE = "day array<int>, micros array<bigint>, raw_id array<string>, close_price array<double>, high_price array<double>, low_price array<double>"
YEAR_DAYS = 364
EPOCH = dt.date(1970, 1, 1)


def board_line(symbol: str, bars: dict[int, tuple]) -> tuple:
    """The line of one bank from its bars by day, each (time, raw id, close, high, low)."""
    *earlier, last = sorted(bars)
    close = bars[last][2]
    before = bars[earlier[-1]][2] if earlier else 0.0
    year = [bars[day] for day in bars if day > last - YEAR_DAYS]
    high = max((bar[3] for bar in year if bar[3] > 0), default=None)
    low = min((bar[4] for bar in year if bar[4] > 0), default=None)
    return symbol, EPOCH + dt.timedelta(last), close, close / before - 1 if before else None, high, low


def update_board(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new bars of one bank into its state, the latest envelope of each day winning; return its line if it changed."""
    bars = {day: tuple(bar) for day, *bar in zip(*state.get)} if state.exists else {}
    old = board_line(key[0], bars) if bars else None
    for rows in batches:
        for day, *bar in rows[BAR].itertuples(index=False, name=None):
            if day not in bars or tuple(bar[:2]) > bars[day][:2]:
                bars[day] = tuple(bar)
    state.update(tuple(map(list, zip(*((day, *bar) for day, bar in bars.items())))))
    new = board_line(key[0], bars)
    if new != old:
        yield pd.DataFrame([new], columns=[field.split()[0] for field in LINE.split(", ")])


def run_board(spark: SparkSession, source: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every file available under ``source`` and stop; restartable from ``checkpoint``."""
    bars = typed_bronze(read_stream(spark, source, ENVELOPE_SCHEMA, max_files_per_trigger), PRICE_DATA).select(
        "symbol", F.unix_date("date").alias("day"), F.unix_micros("_airbyte_extracted_at").alias("micros"),
        F.col("_airbyte_raw_id").alias("raw_id"), "close_price", "high_price", "low_price")
    lines = bars.groupBy("symbol").applyInPandasWithState(update_board, LINE, STATE, "update", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(BOARD, batch.withColumn("batch", F.lit(batch_id)), batch_mark(checkpoint, batch_id))

    (lines.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def current_board(store: TableStore) -> DataFrame:
    """The last published line of each bank."""
    return latest_per_key(store.read_versions(BOARD), ["symbol"], ["batch"]).drop("batch")


def stream_quote_board(spark: SparkSession, base: str) -> DataFrame:
    """The quote board after the stream of raw prices is drained."""
    work = fresh_folder(spark, "quotes")
    store = TableStore(spark, work)
    run_board(spark, table_path(base, PRICE_DATA.raw_table), store, f"{work}/_checkpoint")
    return current_board(store)
