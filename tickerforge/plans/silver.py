"""Silver layer: one current row per natural key, merged into stored tables.

Per key the envelope with the latest extraction time wins (ties: greatest raw
id).  Dated entities keep 2023 and 2024 only; every date is validated first,
so one malformed date fails the job before anything is written.  Because the
date is part of the key of every dated entity, the year filter runs before
the latest-row aggregation and shrinks the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.functions.dates import in_years, strict_date
from tickerforge.operators.latest import latest_per_key
from tickerforge.operators.merge import merge_by_key, sync_schema
from tickerforge.plans.bronze import bronze
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import ENVELOPE_SCHEMA, read_raw
from tickerforge.specs import BASIC_INFO, ENTITIES, FUNDAMENTALS, HOLDERS, PRICE_DATA, RATINGS, SILVER_YEARS, Entity

ORDER = ("_airbyte_extracted_at", "_airbyte_raw_id")


def typed_bronze(raw: DataFrame, entity: Entity, years: Sequence[int] = SILVER_YEARS,
                 fill_defaults: bool = True, dates_checked: bool = False) -> DataFrame:
    """Bronze rows with their envelope order columns, dates cast and validated, years applied.

    With ``dates_checked`` the caller has taken out rows with invalid dates.
    """
    df = bronze(raw, entity, keep_envelope=True, fill_defaults=fill_defaults)
    df = df.select(*entity.bronze_columns, *ORDER)
    if entity.dated:
        date = F.col("date_text")
        day = F.try_to_date(date, "yyyy-MM-dd") if dates_checked else strict_date(date, entity.name)
        # Spark moves filters down to the JSON text and parses it there for every mention of the date, but not past an explode.
        df = df.withColumnRenamed("date", "date_text").withColumn("date", F.explode(F.array(day))).select(*df.columns)
        df = df.where(in_years(F.col("date"), years))
    return df


def finish_silver(latest: DataFrame, entity: Entity, keep_order: bool = False) -> DataFrame:
    """Project latest rows onto the silver columns (plus the order columns if asked)."""
    df = latest
    if entity is FUNDAMENTALS:
        df = df.select(*df.columns,
                       F.col("assets").cast("double").alias("assets_float"),
                       F.col("debt").cast("double").alias("debt_float"),
                       F.col("invested_capital").cast("double").alias("invested_capital_float"),
                       F.col("shares_issued").cast("bigint").alias("shares_issued_int"))
    cols = list(entity.silver_columns) + (list(ORDER) if keep_order else [])
    return df.select(*cols)


def build_silver(raw: DataFrame, entity: Entity, years: Sequence[int] = SILVER_YEARS,
                 fill_defaults: bool = True, keep_order: bool = False, dates_checked: bool = False) -> DataFrame:
    """The silver rows of one raw envelope table."""
    typed = typed_bronze(raw, entity, years, fill_defaults, dates_checked)
    latest = latest_per_key(typed, entity.silver_key, ORDER)
    return finish_silver(latest, entity, keep_order)


def empty_silver(spark: SparkSession, entity: Entity) -> DataFrame:
    """A silver table without rows."""
    return build_silver(spark.createDataFrame([], ENVELOPE_SCHEMA), entity)


def store_silver(store: TableStore, entity: Entity, result: DataFrame) -> DataFrame:
    """Merge a silver result into the stored table by key; return the rows of this result as stored.

    The stored rows are first brought onto the model's columns (added columns
    without backfill, removed columns dropped, changed types cast).  The
    first run simply stores the result.
    """
    stored = store.read(entity.silver_model)
    if stored is None:
        return store.write(entity.silver_model, result)
    merged = store.write(entity.silver_model,
                         merge_by_key(sync_schema(stored, result.schema), result, entity.silver_key))
    return merged.join(result.select(*entity.silver_key).distinct(), list(entity.silver_key), "left_semi")


def refresh_silver(spark: SparkSession, base: str, entity: Entity, store: TableStore | None = None) -> DataFrame:
    """Build one silver table from its raw table and merge it into the store."""
    store = store or TableStore(spark, fresh_folder(spark, "warehouse"))
    return store_silver(store, entity, build_silver(read_raw(spark, base, entity.raw_table), entity))


def silver_basic_info(spark: SparkSession, base: str) -> DataFrame:
    """The current profile of every symbol, merged into the stored silver table."""
    return refresh_silver(spark, base, BASIC_INFO)


def silver_price_data(spark: SparkSession, base: str) -> DataFrame:
    """One daily bar per symbol and date for 2023 and 2024."""
    return refresh_silver(spark, base, PRICE_DATA)


def silver_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    """Current balance-sheet figures per symbol, with typed copies of the four measures."""
    return refresh_silver(spark, base, FUNDAMENTALS)


def silver_holders(spark: SparkSession, base: str) -> DataFrame:
    """One institutional position per symbol, holder and report date for 2023 and 2024."""
    return refresh_silver(spark, base, HOLDERS)


def silver_ratings(spark: SparkSession, base: str) -> DataFrame:
    """One analyst action per symbol, firm and day for 2023 and 2024."""
    return refresh_silver(spark, base, RATINGS)


def silver_prices(spark: SparkSession, base: str) -> DataFrame:
    """Silver prices as a lazy plan, for analytics that read them without storing."""
    return build_silver(read_raw(spark, base, PRICE_DATA.raw_table), PRICE_DATA)


def silver_of(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Silver rows of one entity as a lazy plan."""
    entity = ENTITIES[name]
    return build_silver(read_raw(spark, base, entity.raw_table), entity)
