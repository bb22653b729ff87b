"""Gold layer: monthly price and volume summaries.

Both summaries are one grouped mean with partial aggregation (summed exactly, so
the result does not depend on partitioning or replays), rounded to two
decimals with halves to even.  The per-month summary averages every
symbol-day once; it is not a mean of per-bank means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.functions.dates import month_start
from tickerforge.functions.numeric import exact_mean, round2_half_even
from tickerforge.plans.silver import silver_prices
from tickerforge.sources.store import TableStore, fresh_folder

GOLD_BY_BANK = "monthly_summary_by_bank"
GOLD_BY_MONTH = "monthly_summary"


def summarize_by_bank(prices: DataFrame) -> DataFrame:
    """Per symbol and month: mean open, close and volume, newest month first within a symbol."""
    agg = (prices.groupBy("symbol", month_start(F.col("date")).alias("month"))
           .agg(exact_mean(F.col("open_price")).alias("o"), exact_mean(F.col("close_price")).alias("c"),
                exact_mean(F.col("volume"), whole=True).alias("v")))
    return agg.select("symbol", "month",
                      round2_half_even(F.col("o")).alias("avg_open_price"),
                      round2_half_even(F.col("c")).alias("avg_close_price"),
                      round2_half_even(F.col("v")).alias("avg_volume"))


def order_bank_months(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("symbol").asc(), F.col("month").desc())


def summarize_by_month(prices: DataFrame) -> DataFrame:
    """Per month: mean open, close and volume over all symbol-days."""
    agg = (prices.groupBy(month_start(F.col("date")).alias("month"))
           .agg(exact_mean(F.col("open_price")).alias("o"), exact_mean(F.col("close_price")).alias("c"),
                exact_mean(F.col("volume"), whole=True).alias("v")))
    return agg.select("month",
                      round2_half_even(F.col("o")).alias("avg_open_price"),
                      round2_half_even(F.col("c")).alias("avg_close_price"),
                      round2_half_even(F.col("v")).alias("avg_volume"))


def publish_gold(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Replace a gold table in full."""
    return store.write(name, df)


def monthly_summary_by_bank(spark: SparkSession, base: str) -> DataFrame:
    """Per bank and month, mean open, close and volume of silver prices; stored and returned ordered."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    stored = publish_gold(store, GOLD_BY_BANK, summarize_by_bank(silver_prices(spark, base)))
    return order_bank_months(stored)


def monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per month, mean open, close and volume over all banks' silver prices."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    return publish_gold(store, GOLD_BY_MONTH, summarize_by_month(silver_prices(spark, base)))
