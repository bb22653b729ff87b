"""Keyed merges of a new result into a stored table, and schema following."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.operators.latest import latest_per_key


def merge_by_key(stored: DataFrame | None, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` replace stored rows with the same key; other stored rows stay.

    Duplicates inside ``new`` are kept, as an incremental model does.  The
    anti join and the union are one shuffle on the key.
    """
    if stored is None:
        return new
    stored = stored.select(*new.columns)
    return stored.join(new.select(*keys), list(keys), "left_anti").unionByName(new)


def merge_latest(stored: DataFrame | None, new: DataFrame, keys: Sequence[str], order_by: Sequence[str]
                 ) -> DataFrame:
    """Per key, keep whichever of the stored and the new rows is latest by ``order_by``.

    A late row older than the stored one leaves the key unchanged, so merging
    the same input twice changes nothing.
    """
    combined = new if stored is None else stored.select(*new.columns).unionByName(new)
    return latest_per_key(combined, keys, order_by)


def row_changes(stored: DataFrame | None, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``new`` with a column ``change``: insert, update, or NULL where the stored row has equal values.

    NULL equals NULL, NaN equals NaN, and text compares exactly.  A row with a
    NULL key part matches no stored row and is an insert.
    """
    if stored is None:
        return new.withColumn("change", F.lit("insert"))
    values = F.struct(*[c for c in new.columns if c not in keys])
    old = stored.select(*keys, values.alias("__old"))
    return (new.join(old, list(keys), "left").select(*new.columns, F.when(F.col("__old").isNull(), "insert").when(
        ~values.eqNullSafe(F.col("__old")), "update").alias("change")))


_FILL_DEFAULTS: dict[type, object] = {T.StringType: "", T.LongType: 0, T.IntegerType: 0, T.DoubleType: 0.0}


def _default(dtype: T.DataType) -> Column:
    value = _FILL_DEFAULTS.get(type(dtype))
    return F.lit(value).cast(dtype)


def sync_schema(stored: DataFrame, model: T.StructType) -> DataFrame:
    """Bring stored rows onto the model's schema before a merge.

    Columns that the model adds get the bronze default of their type (NULL for
    other types) without backfill; columns it removes are dropped; columns
    whose type changed are cast.
    """
    have = {f.name: f.dataType for f in stored.schema.fields}
    cols = []
    for f in model.fields:
        if f.name in have:
            c = F.col(f.name)
            cols.append((c if have[f.name] == f.dataType else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(_default(f.dataType).alias(f.name))
    return stored.select(*cols)
