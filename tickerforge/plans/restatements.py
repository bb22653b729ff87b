"""The monthly price summary as it stood at each publication.

A publication takes place at 00:00 UTC on the first of each month and sees the
envelopes extracted before.  A bar thus has versions, each valid for a range of
publications.  A symbol-month is summarised again only at the publications
where one of its bars was added or changed, by joining the bars valid then; no
publication is rebuilt as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.dates import month_start, utc_day
from tickerforge.functions.numeric import exact_mean
from tickerforge.operators.latest import latest_per_key
from tickerforge.plans.silver import ORDER, typed_bronze
from tickerforge.sources.store import storage_root
from tickerforge.sources.tables import read_raw
from tickerforge.specs import PRICE_DATA

VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]


def bar_versions(raw: DataFrame) -> DataFrame:
    """Every version of every silver bar: the publications [published_on, replaced_on) that show it.

    ``revision`` tells a changed bar from a new one.  The windows see one row
    per publication of a bar, however many envelopes it has.
    """
    published = F.add_months(month_start(utc_day(F.col("_airbyte_extracted_at"))), 1)
    key = list(PRICE_DATA.silver_key)
    latest = latest_per_key(typed_bronze(raw, PRICE_DATA).withColumn("published_on", published), [*key, "published_on"], ORDER)
    line = Window.partitionBy(*key).orderBy("published_on")
    values = F.struct(*VALUES)
    versions = (latest.withColumn("before", F.lag(values).over(line))
                .where(F.col("before").isNull() | ~values.eqNullSafe(F.col("before"))))
    return versions.select(*key, month_start(F.col("date")).alias("month"), "published_on",
                           F.lead("published_on").over(line).alias("replaced_on"), F.col("before").isNotNull().alias("revision"), *VALUES)


def restatements(versions: DataFrame) -> DataFrame:
    """One row per symbol, month and publication at which the month's bars differ from those published before."""
    restated = (versions.groupBy("symbol", "month", "published_on")
                .agg(F.count_if("revision").alias("revised_days")).alias("r"))
    bars = versions.alias("v")
    valid = ((F.col("r.symbol") == F.col("v.symbol")) & (F.col("r.month") == F.col("v.month"))
             & (F.col("v.published_on") <= F.col("r.published_on"))
             & (F.col("v.replaced_on").isNull() | (F.col("v.replaced_on") > F.col("r.published_on"))))
    return (restated.join(bars, valid).groupBy("r.symbol", "r.month", "r.published_on", "r.revised_days")
            .agg(F.count(F.lit(1)).alias("days"), exact_mean(F.col("open_price")).alias("avg_open_price"),
                 exact_mean(F.col("close_price")).alias("avg_close_price"), exact_mean(F.col("volume"), whole=True).alias("avg_volume"))
            .select("symbol", "month", "published_on", "days", "revised_days", "avg_open_price", "avg_close_price", "avg_volume"))


def monthly_summary_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Each bank's monthly summary at every publication that restated it, to backtest without later knowledge."""
    storage_root(spark)
    return restatements(bar_versions(read_raw(spark, base, PRICE_DATA.raw_table)).checkpoint(eager=True))
