"""End-to-end jobs: the hourly run and the raw-to-gold refresh, plus incremental variants.

The hourly run chains every layer in one Spark application:

    payloads -> five record sets -> landing (all or nothing per run)
             -> raw envelopes -> bronze views -> silver merges
             -> gold tables -> 30-check report

Each stored layer is read back from the store before the next one uses it,
which cuts the lineage between layers and lets a failed step restart from the
last stored layer.  Gold is published before the checks run, so a failed
check fails the run without withdrawing gold.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.functions.dates import latest_instant
from tickerforge.operators.merge import merge_by_key, sync_schema
from tickerforge.plans.bronze import bronze, bronze_view_name
from tickerforge.plans.checks import run_suite
from tickerforge.plans.extract import current_symbols, section_errors
from tickerforge.plans.gold import (GOLD_BY_BANK, GOLD_BY_MONTH, order_bank_months, publish_gold, summarize_by_bank,
                                    summarize_by_month)
from tickerforge.plans.landing import create_landing, landing_columns, run_landing_load
from tickerforge.plans.silver import ORDER, build_silver, finish_silver, store_silver, typed_bronze
from tickerforge.operators.latest import latest_per_key
from tickerforge.sources.raw import replicate, write_raw
from tickerforge.sources.store import TableStore, fresh_folder, storage_root
from tickerforge.sources.tables import read_payloads, read_raw
from tickerforge.specs import BASIC_INFO, ENTITIES, PRICE_DATA, SILVER_YEARS

log = logging.getLogger(__name__)

SECTION_ERRORS = "extract_section_errors"
SPLIT_AT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def refresh_from_raw(spark: SparkSession, raws: Mapping[str, DataFrame], store: TableStore,
                     fail_on_checks: bool = True, dates_checked: bool = False) -> DataFrame:
    """Bronze views, five silver merges, both gold tables and the check report from raw tables.

    Returns the stored per-bank monthly summary, ordered by symbol, newest
    month first.  The five silver results are checkpointed (to the shared
    checkpoint folder) before the first silver write, so a malformed date in
    any raw table fails the job before a stored table changes.  With
    ``dates_checked`` the raw tables hold no malformed dates.
    """
    storage_root(spark)
    for name, raw in raws.items():
        bronze(raw, ENTITIES[name]).createOrReplaceTempView(bronze_view_name(ENTITIES[name]))
    results = {name: build_silver(raw, ENTITIES[name], dates_checked=dates_checked).checkpoint(eager=True) for name, raw in raws.items()}
    silver = {}
    for name, result in results.items():
        store_silver(store, ENTITIES[name], result)
        silver[ENTITIES[name].silver_model] = store.read(ENTITIES[name].silver_model)
    prices = silver[PRICE_DATA.silver_model]
    by_bank = publish_gold(store, GOLD_BY_BANK, summarize_by_bank(prices))
    publish_gold(store, GOLD_BY_MONTH, summarize_by_month(prices))
    run_suite(spark, store, silver, fail=fail_on_checks)
    return order_bank_months(by_bank)


def raw_to_gold_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh bronze, silver and gold from the five raw tables and run the 30 checks."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    raws = {name: read_raw(spark, base, e.raw_table) for name, e in ENTITIES.items()}
    return refresh_from_raw(spark, raws, store)


def hourly_run(spark: SparkSession, payloads: DataFrame, store: TableStore,
               run_ts: dt.datetime | None = None, tracked: DataFrame | None = None) -> DataFrame:
    """One hourly run over captured payloads; returns the per-bank monthly summary.

    With ``tracked`` (the tracked symbol list) only captures of symbols that
    are still tracked take part.
    """
    if tracked is not None:
        payloads = payloads.join(current_symbols(tracked), "symbol", "left_semi").select(*payloads.columns)
    create_landing(spark, store)
    load = run_landing_load(spark, payloads, store)  # fails on an invalid bar date before anything else is stored
    errors = store.write(SECTION_ERRORS, section_errors(payloads))
    dropped = errors.count()
    if dropped:
        log.warning("dropped %d holder or rating sections with invalid dates", dropped)
    if run_ts is None:
        run_ts = latest_instant(payloads, "captured_at")
    raws = write_raw(store, replicate({n: landing_columns(ENTITIES[n], df) for n, df in load.tables.items()},
                                      run_ts))
    return refresh_from_raw(spark, raws, store)


def hourly_refresh_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """The hourly run from captured payloads through landing, raw, silver and gold."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    return hourly_run(spark, read_payloads(spark, base), store)


# -- runs split by time -----------------------------------------------------------

def split_by_extraction(raw: DataFrame, at: dt.datetime = SPLIT_AT) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(at).cast("timestamp")
    return raw.where(F.col("_airbyte_extracted_at") < cut), raw.where(F.col("_airbyte_extracted_at") >= cut)


# -- schema change ----------------------------------------------------------------

def profile_model_v2(raw: DataFrame, years: Sequence[int] = SILVER_YEARS) -> DataFrame:
    """A changed profile model: website dropped, employee_count narrowed to int, profile_as_of added."""
    typed = typed_bronze(raw, BASIC_INFO, years)
    latest = finish_silver(latest_per_key(typed, BASIC_INFO.silver_key, ORDER), BASIC_INFO, keep_order=True)
    return latest.select("symbol", "industry", "sector", F.col("employee_count").cast("int").alias("employee_count"),
                         "city", "phone", "state", "country", "address",
                         F.col("_airbyte_extracted_at").alias("profile_as_of"))


def schema_sync_silver(spark: SparkSession, base: str) -> DataFrame:
    """Store silver profiles with the first model, then merge a run of a changed model into them.

    Stored rows follow the new model: the dropped column disappears, the
    narrowed column is cast, and the added column is NULL on rows the new run
    did not touch (no backfill).
    """
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    first, second = split_by_extraction(read_raw(spark, base, BASIC_INFO.raw_table))
    store_silver(store, BASIC_INFO, build_silver(first, BASIC_INFO))
    new = profile_model_v2(second)
    stored = sync_schema(store.read(BASIC_INFO.silver_model), new.schema)
    return store.write(BASIC_INFO.silver_model, merge_by_key(stored, new, BASIC_INFO.silver_key))

