"""The 30 silver data checks: 28 not-null and 2 unique checks.

Silver tables are built once, stored (which also cuts their lineage) and then
scanned once per table for all of that table's checks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tickerforge.operators.quality import not_null_report, raise_on_failures, suite_report, unique_report
from tickerforge.plans.silver import refresh_silver
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.specs import BASIC_INFO, ENTITIES, FUNDAMENTALS

REPORT = "data_quality_report"

NOT_NULL_CHECKS = {e.silver_model: e.not_null for e in ENTITIES.values()}
UNIQUE_CHECKS = {e.silver_model: e.unique for e in ENTITIES.values() if e.unique}


def stored_silver(spark: SparkSession, base: str, store: TableStore, names=None) -> dict[str, DataFrame]:
    """Refresh the named silver tables into ``store`` and return them as stored."""
    names = names or list(ENTITIES)
    for n in names:
        refresh_silver(spark, base, ENTITIES[n], store)
    return {ENTITIES[n].silver_model: store.read(ENTITIES[n].silver_model) for n in names}


def not_null_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    return not_null_report(tables, NOT_NULL_CHECKS)


def unique_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    return unique_report(tables, UNIQUE_CHECKS)


def run_suite(spark: SparkSession, store: TableStore, tables: Mapping[str, DataFrame],
              fail: bool = True) -> DataFrame:
    """Write the 30-check report, then fail the run if any check failed."""
    report = store.write(REPORT, suite_report(not_null_checks(tables), unique_checks(tables)))
    if fail:
        raise_on_failures(spark, report)
    return report


def test_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts in the 28 checked columns of the five silver tables."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    return not_null_checks(stored_silver(spark, base, store))


def test_unique(spark: SparkSession, base: str) -> DataFrame:
    """Repeated symbols in the silver profile and fundamentals tables."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    return unique_checks(stored_silver(spark, base, store, [BASIC_INFO.name, FUNDAMENTALS.name]))


def data_quality_suite(spark: SparkSession, base: str) -> DataFrame:
    """All 30 checks as one stored report; raises when any check fails."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    return run_suite(spark, store, stored_silver(spark, base, store))
