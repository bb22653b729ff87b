"""Analytics over silver institutional holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.dates import month_start
from tickerforge.functions.numeric import safe_ratio
from tickerforge.operators.asof import asof_join
from tickerforge.operators.latest import latest_per_key
from tickerforge.plans.silver import silver_of, silver_prices


def latest_positions(holders: DataFrame) -> DataFrame:
    """Each (symbol, holder) pair's most recent report: one aggregate with partial aggregation."""
    return latest_per_key(holders.select("symbol", "holder", "date", "shares", "value"), ["symbol", "holder"],
                          ["date"])


def concentration(holders: DataFrame, k: int = 10) -> DataFrame:
    """Per (symbol, date): holders, total shares, shares of the ``k`` largest holders and their share.

    The ``k`` largest rows per group come from a ranking filtered to ``rank <=
    k``, which Spark limits per group on the map side before the shuffle; they
    are unioned with all rows and summed in one aggregate with partial
    aggregation, so a group with very many holders is never sorted in one task.
    """
    rows = holders.select("symbol", "date", "shares")
    rank = F.row_number().over(Window.partitionBy("symbol", "date").orderBy(F.col("shares").desc()))
    top = (rows.select("*", rank.alias("rank")).where(F.col("rank") <= k)
           .select("symbol", "date", "shares", F.lit(True).alias("top")))
    both = rows.select("*", F.lit(False).alias("top")).unionByName(top)
    agg = (both.groupBy("symbol", "date")
           .agg(F.count(F.when(~F.col("top"), F.lit(1))).alias("holders"),
                F.sum(F.when(~F.col("top"), F.col("shares"))).alias("total_shares"),
                F.coalesce(F.sum(F.when(F.col("top"), F.col("shares"))), F.lit(0)).alias("top10_shares")))
    return agg.select("symbol", "date", "holders", F.col("total_shares").cast("bigint").alias("total_shares"),
                      F.col("top10_shares").cast("bigint").alias("top10_shares"),
                      safe_ratio(F.col("top10_shares").cast("double"), F.col("total_shares").cast("double"))
                      .alias("top10_share"))


def position_changes(holders: DataFrame) -> DataFrame:
    """Change in shares between consecutive report dates of each (symbol, holder)."""
    w = Window.partitionBy("symbol", "holder").orderBy("date")
    prev = holders.select("symbol", "holder", "date", "shares", F.lag("date").over(w).alias("prev_date"),
                          F.lag("shares").over(w).alias("prev_shares"))
    return (prev.where(F.col("prev_date").isNotNull())
            .select("symbol", "holder", "date", "prev_date", "shares", "prev_shares",
                    (F.col("shares") - F.col("prev_shares")).alias("change")))


def breadth(latest: DataFrame) -> DataFrame:
    """Per holder: banks held, total shares and value, latest report date."""
    return (latest.groupBy("holder")
            .agg(F.count(F.lit(1)).alias("banks"), F.sum("shares").cast("bigint").alias("total_shares"),
                 F.sum("value").alias("total_value"), F.max("date").alias("latest_date")))


def value_check(holders: DataFrame, prices: DataFrame) -> DataFrame:
    """Each holding's value against shares times the latest close on or before its report date."""
    ref = prices.select("symbol", F.col("date").alias("close_date"), "close_price")
    j = asof_join(holders.select("symbol", "holder", "date", "shares", "value"), ref, ["symbol"], "date",
                  "close_date", ["close_date", "close_price"])
    implied = F.col("shares").cast("double") * F.col("close_price")
    return j.select("symbol", "holder", "date", "close_date", implied.alias("implied_value"),
                    safe_ratio(F.col("value"), implied).alias("ratio"))


def portfolio_returns(holders: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly return of each holder's portfolio as last reported before the month began.

    A month counts the positions of the last quarter that ended before it, at
    the last closes of the month before and of the month itself.  Positions
    without shares, or in banks without both closes, are left out.
    """
    closes = (prices.where("close_price > 0").groupBy("symbol", month_start(F.col("date")).alias("month"))
              .agg(F.max_by("close_price", "date").alias("close")))
    before = closes.select("symbol", F.add_months("month", 1).alias("month"), F.col("close").alias("close_before"))
    moves = closes.join(before, ["symbol", "month"]).withColumn("quarter", F.trunc(F.add_months("month", -3), "quarter"))
    held = (holders.groupBy("symbol", "holder", F.trunc("date", "quarter").alias("quarter"))
            .agg(F.max_by("shares", "date").alias("shares")).where("shares > 0"))
    worth = (held.join(moves, ["symbol", "quarter"]).groupBy("holder", "month")
             .agg(F.count(F.lit(1)).alias("banks"), F.sum(F.col("shares") * F.col("close_before")).alias("start_value"),
                  F.sum(F.col("shares") * F.col("close")).alias("end_value")))
    return worth.withColumn("ret", F.col("end_value") / F.col("start_value") - 1)


# -- jobs ---------------------------------------------------------------------

def latest_holder_positions(spark: SparkSession, base: str) -> DataFrame:
    """Each institution's most recently reported position in each bank."""
    return latest_positions(silver_of(spark, base, "holders"))


def holder_concentration_top10(spark: SparkSession, base: str) -> DataFrame:
    """Per bank and report date, how much of the reported holding sits with the ten largest holders."""
    return concentration(silver_of(spark, base, "holders"))


def holder_position_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change in each institution's shares in a bank between consecutive report dates."""
    return position_changes(silver_of(spark, base, "holders"))


def holder_breadth(spark: SparkSession, base: str) -> DataFrame:
    """Per institution, banks held and total reported shares and value."""
    return breadth(latest_positions(silver_of(spark, base, "holders")))


def holders_value_check(spark: SparkSession, base: str) -> DataFrame:
    """Each holding's reported value against shares times the close on the report date."""
    return value_check(silver_of(spark, base, "holders"), silver_prices(spark, base))


def holder_portfolio_returns(spark: SparkSession, base: str) -> DataFrame:
    """Monthly return of each institution's reported bank portfolio."""
    return portfolio_returns(silver_of(spark, base, "holders"), silver_prices(spark, base))
