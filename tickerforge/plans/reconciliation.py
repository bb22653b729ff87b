"""Whether silver holds what landing holds, entity by entity and bank by bank."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.plans.landing import create_landing, landing_columns, run_landing_load
from tickerforge.plans.silver import build_silver
from tickerforge.sources.raw import envelope
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import read_payloads, read_raw
from tickerforge.specs import ENTITIES, Entity


def as_silver(table: DataFrame, entity: Entity) -> DataFrame:
    """Landing rows with whole keys as silver would hold them: written as envelopes and read by the same rules."""
    whole = table.dropna(subset=list(entity.silver_key))
    return build_silver(envelope(landing_columns(entity, whole), entity, F.current_timestamp()), entity)


def compare_entity(entity: Entity, landing: DataFrame, silver: DataFrame) -> DataFrame:
    """Per symbol: keys whose values agree, keys whose values differ, and keys found on one side only.

    Both sides have silver's columns.  Keys with an empty part are left out; numbers and text must agree exactly.
    """
    keys = list(entity.silver_key)
    named = reduce(Column.__and__, [F.col(k).cast("string") != "" for k in keys])
    side = lambda df, name: df.where(named).select(*keys, F.struct(*[c for c in entity.silver_columns if c not in keys]).alias(name))
    both = side(landing, "landed").join(side(silver, "refined"), keys, "full")
    one, two = F.col("landed"), F.col("refined")
    return both.groupBy(F.lit(entity.name).alias("table_name"), "symbol").agg(
        F.count_if(one == two).alias("same"), F.count_if(one != two).alias("differing"),
        F.count_if(two.isNull()).alias("only_landing"), F.count_if(one.isNull()).alias("only_silver"))


def reconcile(landing: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Compare all landing tables with their silver tables, both by entity name."""
    return reduce(DataFrame.unionByName, [compare_entity(ENTITIES[n], as_silver(df, ENTITIES[n]), silver[n]) for n, df in landing.items()])


def reconcile_landing_with_silver(spark: SparkSession, base: str) -> DataFrame:
    """Load all captured runs, build silver from the raw tables, and count where the two agree and differ."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    create_landing(spark, store)
    load = run_landing_load(spark, read_payloads(spark, base), store)
    return reconcile(load.tables, {name: build_silver(read_raw(spark, base, e.raw_table), e) for name, e in ENTITIES.items()})
