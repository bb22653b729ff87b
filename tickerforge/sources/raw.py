"""Replication sink: landing rows to raw JSON envelope tables.

Every landing row becomes one envelope: a fresh UUID, the row as a flat JSON
object (NULL fields written as JSON ``null``; NaN and infinite numbers too,
since JSON has no spelling for them), the replication time, and an empty load
time.  The copy is a narrow projection with no shuffle; its input may be any
DataFrame, including a partitioned JDBC read of the landing database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.sources.store import TableStore
from tickerforge.specs import ENTITIES, Entity


def _finite(c: Column) -> Column:
    return F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(None).cast("double")).otherwise(c)


def envelope(df: DataFrame, entity: Entity, run_ts: dt.datetime | Column) -> DataFrame:
    """One raw envelope per landing row of ``entity``."""
    types = dict(entity.landing_columns)
    fields = [(_finite(F.col(n)) if types[n] == "double" else F.col(n)).alias(n) for n in entity.landing_names]
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    return df.select(
        F.expr("uuid()").alias("_airbyte_raw_id"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
        .alias("_airbyte_data"),
        ts.alias("_airbyte_extracted_at"),
        F.lit(None).cast(T.TimestampType()).alias("_airbyte_loaded_at"),
    )


def replicate(tables: dict[str, DataFrame], run_ts: dt.datetime | Column) -> dict[str, DataFrame]:
    """Envelopes of every landing table, keyed by entity name."""
    return {name: envelope(df, ENTITIES[name], run_ts) for name, df in tables.items()}


def write_raw(store: TableStore, envelopes: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Overwrite the five raw tables (each replication writes a new current version)."""
    return {name: store.write(ENTITIES[name].raw_table, df) for name, df in envelopes.items()}
