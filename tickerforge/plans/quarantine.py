"""Set aside raw envelopes whose checked values are missing or unreadable.

Bronze fills such values with '' or 0, which then pass for real ones.  Here
failing envelopes go to a quarantine table with their reasons, and silver and
gold are built from the rest: an older complete envelope stands in for a newer
failing one, and a bad date no longer stops the refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.functions.dates import is_valid_day
from tickerforge.functions.json_fields import parse_schema, parse_texts, single_object, typed_field
from tickerforge.plans.pipeline import refresh_from_raw
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import read_raw
from tickerforge.specs import ENTITIES, Entity


def with_problems(raw: DataFrame, entity: Entity) -> DataFrame:
    """``raw`` and a column ``problems``: the checked columns that fail in an envelope, each with its reason, missing or
    invalid."""
    fields = [f for f in entity.bronze if f.name in entity.not_null]
    text, typed = F.col("_airbyte_data"), F.col("__typed")
    parsed = raw.select("*", parse_texts(text, parse_schema(fields)).alias("__typed")).select(*raw.columns, single_object(typed).alias("__typed"))
    # Text and integers are parsed as text and show whether they are there. A float is NULL both when it is missing and when it
    # can't be read, so only an envelope with such a NULL is parsed again, with floats as text.
    floats = [f for f in fields if f.kind == "float"]
    if floats:
        texts = T.StructType([T.StructField(f.key, T.StringType()) for f in floats])
        unclear = reduce(Column.__or__, [typed.getField(f.key).isNull() for f in floats])
        parsed = parsed.withColumn("__given", F.when(unclear, parse_texts(text, texts))).withColumn("__given", single_object(F.col("__given")))
    found = []
    for f in fields:
        value = typed_field(typed, f, fill=False)
        bad = ~is_valid_day(value) if f.name == "date" else value.isNull()
        missing = typed.getField(f.key).isNull()
        if f in floats:
            missing = missing & F.col("__given").getField(f.key).isNull()
        reason = F.when(missing, "missing").when(bad, "invalid")
        found.append(F.when(reason.isNotNull(), F.struct(F.lit(f.name).alias("column_name"), reason.alias("reason"))))
    return parsed.select(*raw.columns, F.array_compact(F.array(*found)).alias("problems"))


def quarantine_raw_rows(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine failing envelopes, refresh silver and gold from the others, and list each failed value."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    passing, failed = {}, []
    for name, entity in ENTITIES.items():
        # Stored, since a filter on the problems would parse the text again for every value that it looks at.
        # Parquet keeps the range of a plain column, not of an array, so parts of the table without failing rows are read once.
        checked = store.write(f"checked_{entity.raw_table}", with_problems(read_raw(spark, base, entity.raw_table), entity)
                              .withColumn("fails", F.size("problems") > 0))
        failing = store.write(f"quarantine_{entity.raw_table}", checked.where("fails").drop("fails"))
        passing[name] = checked.where("NOT fails").drop("problems", "fails")
        failed.append(failing.select(F.lit(name).alias("table_name"), "_airbyte_raw_id", F.explode("problems").alias("p"))
                      .select("table_name", "_airbyte_raw_id", "p.column_name", "p.reason"))
    refresh_from_raw(spark, passing, store, dates_checked=True)
    return reduce(DataFrame.unionByName, failed)
