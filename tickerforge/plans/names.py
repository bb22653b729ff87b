"""One standard spelling for each institution, analyst firm, grade and industry in silver.

Two spellings are the same name when they are equal after lower-casing and
dropping everything but letters, marks and digits.  The spelling used most
becomes the standard.  Renaming can make keys equal; the row of the newest
envelope then stays.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.operators.latest import latest_per_key
from tickerforge.plans.silver import ORDER, build_silver
from tickerforge.sources.store import TableStore, fresh_folder, storage_root
from tickerforge.sources.tables import read_raw
from tickerforge.specs import BASIC_INFO, ENTITIES, HOLDERS, RATINGS

#: The name fields and the silver columns that hold them.
FIELDS = {"holder": (HOLDERS.name, ("holder",)), "firm": (RATINGS.name, ("firm",)),
          "grade": (RATINGS.name, ("from_grade", "to_grade")), "industry": (BASIC_INFO.name, ("industry",))}


def standard_names(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Every spelling of every field, how often silver uses it, and the standard spelling of its name.

    Ties go to the spelling that comes first in code-point order.  A spelling
    without letters or digits is its own standard.
    """
    spellings = reduce(DataFrame.unionByName, [
        silver[entity].select(F.lit(field).alias("field"), F.explode(F.array(*columns)).alias("spelling"))
        for field, (entity, columns) in FIELDS.items()])
    core = F.regexp_replace(F.lower("spelling"), r"[^\p{L}\p{M}\p{Nd}]", "")
    # A space keeps spellings without a core apart from all cores.
    name = F.when(core == "", F.concat(F.lit(" "), "spelling")).otherwise(core)
    used = spellings.groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("uses")).withColumn("name", name)
    best = used.groupBy("field", "name").agg(F.min(F.struct((-F.col("uses")).alias("rank"), "spelling")).alias("best"))
    return used.join(best, ["field", "name"]).select("field", "spelling", F.col("best.spelling").alias("standard"), "uses")


def rename(entity: str, rows: DataFrame, names: DataFrame) -> DataFrame:
    """Silver rows with standard names; of rows whose keys become equal, the newest stays."""
    for field, (owner, columns) in FIELDS.items():
        for column in columns if owner == entity else ():
            other = names.where((F.col("field") == field) & (F.col("spelling") != F.col("standard"))).select(F.col("spelling").alias(column), "standard")
            rows = rows.join(other, column, "left").withColumn(column, F.coalesce("standard", column)).drop("standard")
    return latest_per_key(rows, ENTITIES[entity].silver_key, ORDER).select(*ENTITIES[entity].silver_columns)


def standardise(spark: SparkSession, base: str, store: TableStore) -> DataFrame:
    """Write holders, ratings and profiles with standard names to ``store``; returns the spellings."""
    storage_root(spark)
    silver = {e.name: build_silver(read_raw(spark, base, e.raw_table), e, keep_order=True).checkpoint(eager=True)
              for e in (HOLDERS, RATINGS, BASIC_INFO)}
    names = store.write("standard_names", standard_names(silver))
    for entity, rows in silver.items():
        store.write(ENTITIES[entity].silver_model, rename(entity, rows, names))
    return names


def standardise_silver_names(spark: SparkSession, base: str) -> DataFrame:
    """Give each name in silver one spelling, and list all spellings with their standard."""
    return standardise(spark, base, TableStore(spark, fresh_folder(spark, "warehouse")))
