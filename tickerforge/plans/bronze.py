"""Bronze layer: typed views over the raw JSON envelopes.

Each envelope's JSON text is parsed once into a struct holding only the keys
the entity needs (column pruning inside the JSON); the typed fields then fill
'' / 0 / 0.0 for missing, null or unreadable values.  Bronze is published as
a temporary view and stores nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.functions.json_fields import parse_schema, parse_texts, single_object, typed_field
from tickerforge.sources.tables import ENVELOPE_COLUMNS, read_raw
from tickerforge.specs import BASIC_INFO, FUNDAMENTALS, HOLDERS, PRICE_DATA, RATINGS, Entity

_PARSED = "__parsed"


def bronze(raw: DataFrame, entity: Entity, keep_envelope: bool = False, fill_defaults: bool = True) -> DataFrame:
    """Parse raw envelopes into the entity's bronze columns, one row per envelope.

    With ``keep_envelope`` the four envelope columns follow the bronze
    columns, for jobs that order envelopes by extraction time.
    """
    parsed = parse_texts(F.col("_airbyte_data"), parse_schema(entity.bronze)).alias(_PARSED)
    extra = [F.col(c) for c in ENVELOPE_COLUMNS] if keep_envelope else []
    return (raw.select(parsed, *extra).select(single_object(F.col(_PARSED)).alias(_PARSED), *extra)
            .select(*[typed_field(F.col(_PARSED), f, fill_defaults) for f in entity.bronze], *extra))


def bronze_view_name(entity: Entity) -> str:
    return f"bronze_{entity.name}"


def publish_bronze(spark: SparkSession, base: str, entity: Entity) -> DataFrame:
    """Register the entity's bronze view over its raw table and return it."""
    df = bronze(read_raw(spark, base, entity.raw_table), entity)
    df.createOrReplaceTempView(bronze_view_name(entity))
    return spark.table(bronze_view_name(entity))


def bronze_basic_info(spark: SparkSession, base: str) -> DataFrame:
    """Company profiles parsed from the raw profile envelopes."""
    return publish_bronze(spark, base, BASIC_INFO)


def bronze_price_data(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars parsed from the raw price envelopes; the date stays text."""
    return publish_bronze(spark, base, PRICE_DATA)


def bronze_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    """Balance-sheet figures; the float share count is read as an exact integer."""
    return publish_bronze(spark, base, FUNDAMENTALS)


def bronze_holders(spark: SparkSession, base: str) -> DataFrame:
    """Institutional positions parsed from the raw holder envelopes."""
    return publish_bronze(spark, base, HOLDERS)


def bronze_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Analyst actions parsed from the raw envelopes, six text columns."""
    return publish_bronze(spark, base, RATINGS)
