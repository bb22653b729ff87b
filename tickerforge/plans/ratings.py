"""Analytics over silver analyst actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.dates import month_start
from tickerforge.functions.numeric import safe_ratio
from tickerforge.operators.asof import asof_join
from tickerforge.operators.latest import latest_per_key
from tickerforge.plans.silver import silver_of, silver_prices

DIRECTIONAL = ("up", "down")


def actions_monthly(ratings: DataFrame) -> DataFrame:
    """Per symbol, month and action text: the number of actions."""
    return (ratings.groupBy("symbol", month_start(F.col("date")).alias("month"), "action")
            .agg(F.count(F.lit(1)).alias("actions")))


def latest_per_firm(ratings: DataFrame) -> DataFrame:
    """Each firm's most recent rating of each symbol."""
    return latest_per_key(ratings.select("symbol", "firm", "date", "from_grade", "to_grade", "action"),
                          ["symbol", "firm"], ["date"])


def consensus(latest: DataFrame) -> DataFrame:
    """Per symbol and current grade: firms holding it and their share of the symbol's firms."""
    counts = latest.groupBy("symbol", F.col("to_grade").alias("grade")).agg(F.count(F.lit(1)).alias("firms"))
    total = F.sum("firms").over(Window.partitionBy("symbol"))
    return counts.select("symbol", "grade", "firms", (F.col("firms") / total).alias("share"))


def price_reaction(ratings: DataFrame, prices: DataFrame, horizon: int = 5) -> DataFrame:
    """Close move from the last close on or before an up/down action to ``horizon`` silver rows later."""
    later = F.lead("close_price", horizon).over(Window.partitionBy("symbol").orderBy("date"))
    ref = prices.select("symbol", F.col("date").alias("base_date"), F.col("close_price").alias("base_close"),
                        later.alias("later_close"))
    probe = ratings.where(F.col("action").isin(*DIRECTIONAL)).select("symbol", "firm", "date", "action")
    j = asof_join(probe, ref, ["symbol"], "date", "base_date", ["base_date", "base_close", "later_close"])
    return j.select("symbol", "firm", "date", "action", "base_date", "base_close", "later_close",
                    (safe_ratio(F.col("later_close"), F.col("base_close")) - 1).alias("reaction"))


def firm_activity(ratings: DataFrame) -> DataFrame:
    """Per firm and year: actions, banks covered, upgrades and downgrades."""
    return (ratings.groupBy("firm", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("actions"), F.countDistinct("symbol").alias("banks"),
                 F.count_if(F.col("action") == "up").alias("upgrades"),
                 F.count_if(F.col("action") == "down").alias("downgrades")))


# -- jobs ---------------------------------------------------------------------

def rating_actions_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per bank, month and action type, the number of analyst actions."""
    return actions_monthly(silver_of(spark, base, "upgrades_downgrades"))


def latest_rating_per_firm(spark: SparkSession, base: str) -> DataFrame:
    """Each analyst firm's most recent rating of each bank."""
    return latest_per_firm(silver_of(spark, base, "upgrades_downgrades"))


def rating_consensus(spark: SparkSession, base: str) -> DataFrame:
    """Per bank, how many firms currently hold each grade."""
    return consensus(latest_per_firm(silver_of(spark, base, "upgrades_downgrades")))


def rating_price_reaction(spark: SparkSession, base: str) -> DataFrame:
    """Price move over the five trading days after each upgrade or downgrade."""
    return price_reaction(silver_of(spark, base, "upgrades_downgrades"), silver_prices(spark, base))


def analyst_firm_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per analyst firm and year: actions, banks covered, upgrades and downgrades."""
    return firm_activity(silver_of(spark, base, "upgrades_downgrades"))
