"""Readers for the warehouse's input tables, always with a declared schema.

Declaring the schema keeps schema inference off the read path and lets the
Parquet scan prune columns and push filters.  ``base`` is the folder that
holds one ``<name>.parquet`` per table (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("_airbyte_raw_id", T.StringType(), True),
    T.StructField("_airbyte_data", T.StringType(), True),
    T.StructField("_airbyte_extracted_at", T.TimestampType(), True),
    T.StructField("_airbyte_loaded_at", T.TimestampType(), True),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def envelope_digest() -> Column:
    """A SHA-256 digest of all four envelope columns, to compare envelopes without carrying their text."""
    exact = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
             for f in ENVELOPE_SCHEMA.fields]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


INFO_SCHEMA = T.StructType([
    T.StructField("industry", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("fullTimeEmployees", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("address1", T.StringType()),
    T.StructField("totalAssets", T.DoubleType()),
    T.StructField("totalDebt", T.DoubleType()),
    T.StructField("capitalExpenditures", T.DoubleType()),
    T.StructField("sharesOutstanding", T.DoubleType()),
])

BAR_SCHEMA = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

HOLDER_SCHEMA = T.StructType([
    T.StructField("Date Reported", T.StringType()),
    T.StructField("Holder", T.StringType()),
    T.StructField("Shares", T.LongType()),
    T.StructField("Value", T.DoubleType()),
])

ACTION_SCHEMA = T.StructType([
    T.StructField("GradeDate", T.StringType()),
    T.StructField("Firm", T.StringType()),
    T.StructField("ToGrade", T.StringType()),
    T.StructField("FromGrade", T.StringType()),
    T.StructField("Action", T.StringType()),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType(), True),
    T.StructField("run_id", T.LongType(), True),
    T.StructField("captured_at", T.TimestampType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("info", INFO_SCHEMA, True),
    T.StructField("history", T.ArrayType(BAR_SCHEMA), True),
    T.StructField("institutional_holders", T.ArrayType(HOLDER_SCHEMA), True),
    T.StructField("upgrades_downgrades", T.ArrayType(ACTION_SCHEMA), True),
])

TRACKED_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType(), True),
    T.StructField("exchange", T.StringType(), True),
    T.StructField("added_on", T.DateType(), True),
    T.StructField("removed_on", T.DateType(), True),
])

RAW_TABLES = ("raw_basic_info", "raw_price_data", "raw_fundamentals", "raw_holders", "raw_upgrades_downgrades")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_batches(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Several delivered batches of one table as one scan (one plan, one set of tasks)."""
    return spark.read.schema(schema).parquet(*paths)


def read_raw(spark: SparkSession, base: str, raw_table: str) -> DataFrame:
    """One raw envelope table: id, JSON text, extraction and load times."""
    return read_table(spark, base, raw_table, ENVELOPE_SCHEMA)


def read_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Captured provider responses, one per row."""
    return read_table(spark, base, "provider_payloads", PAYLOAD_SCHEMA)


def read_tracked(spark: SparkSession, base: str) -> DataFrame:
    """The symbols the hourly runs should cover."""
    return read_table(spark, base, "tracked_symbols", TRACKED_SCHEMA)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The file source wants a folder; a table stored as one file is addressed by
    an exact-match glob (the last character as a one-letter class).
    """
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))
