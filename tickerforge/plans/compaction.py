"""Smaller raw tables that keep every state the warehouse ever had.

Replication appends the same landing row again and again.  Only an envelope
that gives its key other values than the envelope before it is needed to
rebuild silver as of any past instant; the others can go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.plans.bronze import bronze
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import ENVELOPE_COLUMNS, read_raw
from tickerforge.specs import ENTITIES, Entity

ORDER = ("_airbyte_extracted_at", "_airbyte_raw_id", "_airbyte_data", "_airbyte_loaded_at")


def changing_envelopes(raw: DataFrame, entity: Entity) -> DataFrame:
    """Envelopes that are the first of their key or differ in a bronze value from the one before.

    A key's timeline is cut into hours, so that a key with very many envelopes
    is many small windows.  Each hour starts from the values that the key's
    last earlier hour ended with.  Of envelopes repeated outright one stays at
    most.  NULL extraction times come first; dates are not validated.
    """
    keys = list(entity.silver_key)
    values = F.struct(*entity.bronze_columns).alias("values")
    rows = bronze(raw, entity, keep_envelope=True).select(
        *keys, F.date_trunc("hour", "_airbyte_extracted_at").alias("hour"), values, F.struct(*ORDER).alias("envelope"))
    ends = rows.groupBy(*keys, "hour").agg(F.max(F.struct("envelope", "values"))["values"].alias("values"))
    earlier = F.lag("values").over(Window.partitionBy(*keys).orderBy("hour"))
    starts = ends.withColumn("values", earlier).where("values IS NOT NULL")
    line = Window.partitionBy(*keys, "hour").orderBy(F.col("envelope").asc_nulls_first())
    before = rows.unionByName(starts, allowMissingColumns=True).withColumn("before", F.lag("values").over(line))
    changed = F.col("before").isNull() | (F.col("before") != F.col("values"))
    return before.where(F.col("envelope").isNotNull() & changed).select(*[F.col(f"envelope.{c}") for c in ENVELOPE_COLUMNS])


def compact_raw_layer(spark: SparkSession, base: str) -> DataFrame:
    """Write the five raw tables without envelopes that changed nothing, and list the envelopes that stay."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    kept = [store.write(e.raw_table, changing_envelopes(read_raw(spark, base, e.raw_table), e))
            .select(F.lit(name).alias("table_name"), "_airbyte_raw_id", "_airbyte_extracted_at") for name, e in ENTITIES.items()]
    return reduce(DataFrame.unionByName, kept)
