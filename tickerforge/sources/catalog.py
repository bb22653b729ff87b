"""Publish stored tables in the session catalog, one database per layer.

Each stored table's current version becomes an external Parquet table, so
SQL users can query ``gold.monthly_summary_by_bank`` while writers keep
producing new versions.  Re-publishing points the name at the newest
version; dropping an external table never touches its files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tickerforge.sources.store import TableStore

LAYERS = {
    "landing": ("landing",),
    "raw": ("raw_basic_info", "raw_price_data", "raw_fundamentals", "raw_holders", "raw_upgrades_downgrades"),
    "silver": ("silver_basic_info", "silver_price_data", "silver_fundamentals", "silver_holders",
               "silver_upgrades_downgrades"),
    "gold": ("monthly_summary", "monthly_summary_by_bank", "data_quality_report"),
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish(spark: SparkSession, store: TableStore, database: str, names: Iterable[str]) -> list[str]:
    """Create ``database`` if missing and point one external table per stored table at its current version."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    published = []
    for name in names:
        location = store.current_path(name)
        if location is None:
            continue
        qualified = f"{_quote(database)}.{_quote(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
        published.append(f"{database}.{name}")
    return published


def publish_layers(spark: SparkSession, store: TableStore, prefix: str = "") -> list[str]:
    """Publish raw, silver and gold tables, each layer in its own database (``<prefix><layer>``)."""
    out = []
    for layer, names in LAYERS.items():
        if layer == "landing":
            continue
        out += publish(spark, store, f"{prefix}{layer}", names)
    return out
