"""The market as a whole: an index of all banks, and one analysis row per bank and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.dates import month_start
from tickerforge.functions.numeric import safe_ratio
from tickerforge.operators.asof import asof_join
from tickerforge.plans.silver import silver_of, silver_prices
from tickerforge.specs import BASIC_INFO, FUNDAMENTALS, HOLDERS, RATINGS


def market_index(prices: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """The chained index: each day's return covers only banks that also traded on the market day before.

    Banks are summed per day first, so that the windows over the calendar see
    one row per market day.
    """
    calendar = Window.orderBy("date")
    worth = (prices.where("close_price > 0").join(fundamentals.where("shares_issued > 0").select("symbol", "shares_issued"), "symbol")
             .select("symbol", "date", (F.col("close_price") * F.col("shares_issued")).alias("value")))
    days = worth.select("date").distinct().withColumn("day_before", F.lag("date").over(calendar))
    line = Window.partitionBy("symbol").orderBy("date")
    member = F.col("last_date") == F.col("day_before")
    daily = (worth.withColumn("last_date", F.lag("date").over(line)).withColumn("last_value", F.lag("value").over(line))
             .join(days, "date").groupBy("date", "day_before")
             .agg(F.count_if(member).alias("members"), F.sum(F.when(member, F.col("value"))).alias("now"),
                  F.sum(F.when(member, F.col("last_value"))).alias("then")))
    growth = F.when(F.col("members") > 0, F.col("now") / F.col("then")).otherwise(F.lit(1.0))
    level = F.exp(F.sum(F.log(growth)).over(calendar)) * 100
    return daily.select("date", "members", F.when(F.col("day_before").isNotNull(), growth - 1).alias("ret"), level.alias("level"))


def panel(prices: DataFrame, profiles: DataFrame, fundamentals: DataFrame, holders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join the five silver tables at the grain of bank and month.

    Every table is reduced to that grain before its join.  Holdings count by
    quarter: a month uses the last quarter that has ended by its last day.
    """
    months = (prices.groupBy("symbol", month_start(F.col("date")).alias("month"))
              .agg(F.count(F.lit(1)).alias("trading_days"), F.max_by("close_price", "date").alias("close_price"), F.sum("volume").alias("volume"))
              .withColumn("quarter", F.trunc(F.add_months("month", -2), "quarter")))
    held = (holders.groupBy("symbol", "holder", F.trunc("date", "quarter").alias("quarter")).agg(F.max_by("shares", "date").alias("shares"))
            .groupBy("symbol", "quarter").agg(F.count(F.lit(1)).alias("institutions"), F.sum("shares").alias("institutional_shares")))
    actions = (ratings.groupBy("symbol", month_start(F.col("date")).alias("month"))
               .agg(F.count_if(F.col("action") == "up").alias("upgrades"), F.count_if(F.col("action") == "down").alias("downgrades")))
    rows = (months.join(profiles.select("symbol", "sector", "country"), "symbol", "left")
            .join(fundamentals.select("symbol", "shares_issued"), "symbol", "left")
            .join(held, ["symbol", "quarter"], "left").join(actions, ["symbol", "month"], "left")
            .fillna(0, ["institutions", "institutional_shares", "upgrades", "downgrades"]))
    return rows.select("symbol", "month", "sector", "country", "trading_days", "close_price", "volume",
                       (F.col("close_price") * F.col("shares_issued")).alias("market_cap"), "institutions", "institutional_shares",
                       safe_ratio(F.col("institutional_shares"), F.col("shares_issued")).alias("institutional_ratio"), "upgrades", "downgrades")


def track_record(ratings: DataFrame, prices: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Mean daily return of banks, and of the index, while a firm's latest call on them was up or down.

    A call counts from the market day after it until the firm's next call on
    the bank.  Returns are summed along each bank's days once; a call then needs
    only the sums at its start and end, however many days it was in force.
    """
    days = (market_index(prices, fundamentals).withColumn("day_before", F.lag("date").over(Window.orderBy("date")))
            .select("date", "day_before", F.col("ret").alias("index_ret")))
    closes = prices.where("close_price > 0").select("symbol", "date", "close_price")
    before = closes.select("symbol", F.col("date").alias("day_before"), F.col("close_price").alias("close_before"))
    so_far = Window.partitionBy("symbol").orderBy("day_before")
    sums = (closes.join(days, "date").join(before, ["symbol", "day_before"])
            .select("symbol", "day_before", F.count(F.lit(1)).over(so_far).alias("days"),
                    F.sum(F.col("close_price") / F.col("close_before") - 1).over(so_far).alias("ret"),
                    F.sum("index_ret").over(so_far).alias("index_ret")))
    calls = (ratings.where(F.col("action").isin("up", "down"))
             .withColumn("next", F.lead("date").over(Window.partitionBy("symbol", "firm").orderBy("date"))))
    ends = calls.select("symbol", "firm", "action", F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.date_sub("date", 1).alias("until")),
        F.struct(F.lit(1).alias("sign"), F.coalesce(F.date_sub("next", 1), F.lit("9999-12-31").cast("date")).alias("until")))).alias("end"))
    found = asof_join(ends.select("symbol", "firm", "action", "end.*"), sums, ["symbol"], "until", "day_before", ["days", "ret", "index_ret"])
    per_bank = (found.groupBy("firm", "action", "symbol")
                .agg(*(F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("days", "ret", "index_ret"))).where("days > 0"))
    return (per_bank.groupBy("firm", "action").agg(F.count(F.lit(1)).alias("banks"), F.sum("days").alias("bank_days"),
                                                   F.sum("ret").alias("ret"), F.sum("index_ret").alias("index_ret"))
            .select("firm", "action", "banks", "bank_days", (F.col("ret") / F.col("bank_days")).alias("mean_ret"),
                    (F.col("index_ret") / F.col("bank_days")).alias("mean_index_ret")))


def bank_index_daily(spark: SparkSession, base: str) -> DataFrame:
    """A daily index of all banks weighted by market value, which starts at 100."""
    return market_index(silver_prices(spark, base), silver_of(spark, base, FUNDAMENTALS.name))


def bank_month_panel(spark: SparkSession, base: str) -> DataFrame:
    """Per bank and month: prices, profile, market value, institutional holdings and analyst actions."""
    return panel(silver_prices(spark, base), *(silver_of(spark, base, e.name) for e in (BASIC_INFO, FUNDAMENTALS, HOLDERS, RATINGS)))


def analyst_track_record(spark: SparkSession, base: str) -> DataFrame:
    """Per analyst firm: how banks did against the index while its latest call on them was an upgrade or a downgrade."""
    return track_record(silver_of(spark, base, RATINGS.name), silver_prices(spark, base), silver_of(spark, base, FUNDAMENTALS.name))
