"""Refreshes that rewrite only the months whose rows really change.

Dated silver tables and both monthly summaries are stored by month.  A refresh
reduces the newly extracted envelopes to the latest row per key, compares it
with the stored rows of the same months, and writes the months with a new or
changed row; a row replaced by equal values is no change.  Gold is recomputed
for the written months of silver prices alone.  A refresh without changes
writes nothing, so a repeated one is harmless.

Envelopes must reach the refreshes in the order of their extraction times: a
refresh takes everything extracted since the one before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.functions.dates import month_start
from tickerforge.operators.merge import merge_by_key, row_changes
from tickerforge.plans.gold import GOLD_BY_BANK, GOLD_BY_MONTH, order_bank_months, summarize_by_bank, summarize_by_month
from tickerforge.plans.pipeline import split_by_extraction
from tickerforge.plans.silver import build_silver, empty_silver
from tickerforge.sources.store import TableStore, fresh_folder, storage_root
from tickerforge.sources.tables import read_raw
from tickerforge.specs import ENTITIES, HOLDERS, PRICE_DATA, RATINGS, Entity


def month_of_row() -> Column:
    return month_start(F.col("date"))


def merge_months(store: TableStore, entity: Entity, result: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """Merge silver rows into the stored months; returns the rows with their ``change`` and the months written.

    ``result`` has one row per key and is read several times: store it first.
    The collected months are bounded by the calendar.
    """
    months = [r[0] for r in result.select(month_of_row()).distinct().collect()]
    stored = store.read_months(entity.silver_model, months)
    changes = row_changes(stored, result, entity.silver_key).checkpoint(eager=True)
    written = sorted(r[0] for r in changes.where("change IS NOT NULL").select(month_of_row()).distinct().collect())
    if written:
        old = store.read_months(entity.silver_model, written)
        store.write_months(entity.silver_model, merge_by_key(old, result.where(month_of_row().isin(written)), entity.silver_key), month_of_row())
    return changes, written


def merge_table(store: TableStore, entity: Entity, result: DataFrame) -> DataFrame:
    """Merge silver rows of an undated entity into its table, which is written only if a row changes."""
    changes = row_changes(store.read(entity.silver_model), result, entity.silver_key).checkpoint(eager=True)
    new = changes.where("change IS NOT NULL").drop("change")
    if not new.isEmpty():
        store.write(entity.silver_model, merge_by_key(store.read(entity.silver_model), new, entity.silver_key))
    return changes


def refresh_gold_months(store: TableStore, months: list[dt.date]) -> None:
    """Recompute both monthly summaries for the given months from the stored silver prices."""
    if months:
        prices = store.read_months(PRICE_DATA.silver_model, months)
        store.write_months(GOLD_BY_BANK, summarize_by_bank(prices), F.col("month"))
        store.write_months(GOLD_BY_MONTH, summarize_by_month(prices), F.col("month"))


def refresh_months(spark: SparkSession, raws: Mapping[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    """Bring the stored tables up to date with new envelopes; returns each entity's rows with their ``change``.

    All silver results are stored before the first table changes, so an
    invalid date fails the refresh and leaves every table as it was.
    """
    storage_root(spark)
    results = {name: build_silver(raw, ENTITIES[name]).checkpoint(eager=True) for name, raw in raws.items()}
    changes = {}
    for name, result in results.items():
        if not ENTITIES[name].dated:
            changes[name] = merge_table(store, ENTITIES[name], result)
            continue
        changes[name], written = merge_months(store, ENTITIES[name], result)
        if name == PRICE_DATA.name:
            refresh_gold_months(store, written)
    return changes


def month_report(store: TableStore, changes: Mapping[str, DataFrame]) -> DataFrame:
    """Per silver table and stored month: its rows, and how many of them the refresh added and changed."""
    parts = []
    for name, rows in changes.items():
        model = ENTITIES[name].silver_model
        stored = store.read_months(model)
        if stored is not None:
            counts = rows.groupBy(month_of_row().alias("month")).agg(F.count_if(F.col("change") == "insert").alias("rows_added"),
                                                            F.count_if(F.col("change") == "update").alias("rows_changed"))
            parts.append(stored.groupBy(month_of_row().alias("month")).agg(F.count(F.lit(1)).alias("row_count")).join(counts, "month", "left")
                         .select(F.lit(model).alias("table_name"), "month", "row_count",
                                 *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_added", "rows_changed")]))
    if not parts:
        return store.spark.createDataFrame([], "table_name string, month date, row_count bigint, rows_added bigint, rows_changed bigint")
    return reduce(DataFrame.unionByName, parts)


def refresh_changed_months(spark: SparkSession, base: str) -> DataFrame:
    """Store dated silver and gold by month, refresh them with later envelopes, and report what changed in each month."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    halves = {e.name: split_by_extraction(read_raw(spark, base, e.raw_table)) for e in (PRICE_DATA, HOLDERS, RATINGS)}
    refresh_months(spark, {name: first for name, (first, _) in halves.items()}, store)
    return month_report(store, refresh_months(spark, {name: second for name, (_, second) in halves.items()}, store))


def two_price_refreshes(spark: SparkSession, base: str) -> tuple[TableStore, DataFrame]:
    """Silver prices and gold stored by two refreshes, split by extraction time; also returns silver without rows."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    for part in split_by_extraction(read_raw(spark, base, PRICE_DATA.raw_table)):
        refresh_months(spark, {PRICE_DATA.name: part}, store)
    return store, empty_silver(spark, PRICE_DATA)


def silver_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    """Silver prices built in two runs, the second merged into the stored months that it changes."""
    store, empty = two_price_refreshes(spark, base)
    return store.read_months(PRICE_DATA.silver_model, default=empty)


def gold_incremental_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The per-bank monthly summary after a second silver run, recomputed only for the months that run changed."""
    store, empty = two_price_refreshes(spark, base)
    return order_bank_months(store.read_months(GOLD_BY_BANK, default=summarize_by_bank(empty)))
