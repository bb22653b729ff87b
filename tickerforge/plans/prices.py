"""Analytics over silver daily prices.

Silver holds at most one bar per symbol and trading day, so a window
partitioned by symbol sees at most one row per day of history, however many
envelopes a busy symbol received.  Joins to profiles and fundamentals (one
row per symbol) are left to adaptive execution, which broadcasts the small
side once its measured size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.dates import month_start
from tickerforge.functions.numeric import exact_mean, round2_half_even, safe_ratio
from tickerforge.plans.silver import silver_of, silver_prices
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import read_tracked


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("date")


def returns(prices: DataFrame) -> DataFrame:
    """Close-to-close return from the previous silver day of the same symbol."""
    prev_date = F.lag("date").over(_by_symbol())
    prev_close = F.lag("close_price").over(_by_symbol())
    with_prev = prices.select("symbol", "date", "close_price", prev_date.alias("prev_date"),
                              prev_close.alias("prev_close"))
    return (with_prev.where(F.col("prev_date").isNotNull())
            .select("symbol", "date", "prev_date",
                    (safe_ratio(F.col("close_price"), F.col("prev_close")) - 1).alias("ret")))


def monthly_returns(prices: DataFrame) -> DataFrame:
    """First and last close of each symbol-month and the return between them."""
    agg = (prices.groupBy("symbol", month_start(F.col("date")).alias("month"))
           .agg(F.count(F.lit(1)).alias("days"),
                F.min_by("close_price", "date").alias("first_close"),
                F.max_by("close_price", "date").alias("last_close")))
    return agg.select("symbol", "month", "days", "first_close", "last_close",
                      (safe_ratio(F.col("last_close"), F.col("first_close")) - 1).alias("ret"))


def rolling_volatility(rets: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``n`` returns, from the n-th return on."""
    w = _by_symbol().rowsBetween(-(n - 1), 0)
    rn = F.row_number().over(_by_symbol())
    non_null = F.count("ret").over(w)
    vol = F.when(non_null == n, F.stddev_samp("ret").over(w))
    return (rets.select("symbol", "date", rn.alias("rn"), vol.alias("vol_20d"))
            .where(F.col("rn") >= n).select("symbol", "date", "vol_20d"))


def moving_averages_of(prices: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Mean close of the last ``short`` and ``long`` rows; NULL until that many rows exist."""
    def ma(k: int):
        w = _by_symbol().rowsBetween(-(k - 1), 0)
        return F.when(F.count(F.lit(1)).over(w) == k, F.avg("close_price").over(w))
    return prices.select("symbol", "date", "close_price", ma(short).alias("ma_20"), ma(long).alias("ma_50"))


def gaps(prices: DataFrame, more_than_days: int = 4) -> DataFrame:
    """Consecutive silver dates of a symbol lying more than ``more_than_days`` apart."""
    nxt = F.lead("date").over(_by_symbol())
    pairs = prices.select("symbol", F.col("date").alias("from_date"), nxt.alias("to_date"))
    return (pairs.where(F.col("to_date").isNotNull())
            .select("symbol", "from_date", "to_date", F.datediff("to_date", "from_date").alias("gap_days"))
            .where(F.col("gap_days") > more_than_days))


def top_volume(prices: DataFrame, k: int = 3) -> DataFrame:
    """Per symbol, the ``k`` days of highest volume; ties go to the earlier date."""
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("volume").desc(), F.col("date").asc()))
    return (prices.select("symbol", rank.alias("rank"), "date", "volume", "close_price")
            .where(F.col("rank") <= k))


def month_end_close(prices: DataFrame) -> DataFrame:
    """Per symbol and month: the last silver date and its close."""
    return (prices.groupBy("symbol", month_start(F.col("date")).alias("month"))
            .agg(F.max("date").alias("last_date"), F.max_by("close_price", "date").alias("last_close")))


def market_caps(prices: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Month-end market value with the current share count; symbols without fundamentals drop out."""
    shares = fundamentals.select("symbol", "shares_issued")
    return (month_end_close(prices).join(shares, "symbol")
            .select("symbol", "month", "last_date", "last_close",
                    (F.col("last_close") * F.col("shares_issued").cast("double")).alias("market_cap")))


def market_cap_ranks(caps: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` largest market values; ties go to the smaller symbol."""
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("market_cap").desc(), F.col("symbol")))
    return caps.select("month", rank.alias("rank"), "symbol", "market_cap").where(F.col("rank") <= k)


def bar_anomalies(prices: DataFrame) -> DataFrame:
    """One row per silver bar and broken price rule."""
    o, h, lo, c, v = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price", "volume"))
    rules = [
        ("low_above_high", lo > h),
        ("open_outside_range", (o < lo) | (o > h)),
        ("close_outside_range", (c < lo) | (c > h)),
        ("zero_price", (o == 0) | (h == 0) | (lo == 0) | (c == 0)),
        ("zero_volume", v == 0),
        ("negative", (o < 0) | (h < 0) | (lo < 0) | (c < 0) | (v < 0)),
    ]
    flags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    return prices.select("symbol", "date", F.explode(flags).alias("rule"))


def stale(prices: DataFrame, tracked: DataFrame, newest: object, days: int = 5) -> DataFrame:
    """Tracked symbols whose last silver date lies more than ``days`` before ``newest``, or that have none."""
    last = prices.groupBy("symbol").agg(F.max("date").alias("last_date"))
    d = F.lit(newest).cast("date")
    behind = F.datediff(d, F.col("last_date"))
    return (tracked.where(F.col("removed_on").isNull()).select("symbol").join(last, "symbol", "left")
            .select("symbol", "last_date", behind.cast("int").alias("days_behind"))
            .where(F.col("last_date").isNull() | (F.col("days_behind") > days)))


def ratios(fundamentals: DataFrame, prices: DataFrame) -> DataFrame:
    """Leverage, capital spending and market value at the latest close, per fundamentals row."""
    latest = prices.groupBy("symbol").agg(F.max_by("close_price", "date").alias("latest_close"))
    f = fundamentals.join(latest, "symbol", "left")
    return f.select("symbol",
                    safe_ratio(F.col("debt"), F.col("assets")).alias("debt_to_assets"),
                    safe_ratio(F.col("invested_capital"), F.col("assets")).alias("capex_to_assets"),
                    "latest_close",
                    (F.col("latest_close") * F.col("shares_issued").cast("double")).alias("market_cap"))


def by_sector(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per sector, industry and month: banks, mean close and mean volume."""
    j = prices.join(profiles.select("symbol", "sector", "industry"), "symbol")
    agg = (j.groupBy("sector", "industry", month_start(F.col("date")).alias("month"))
           .agg(F.countDistinct("symbol").alias("banks"), exact_mean(F.col("close_price")).alias("c"),
                exact_mean(F.col("volume"), whole=True).alias("v")))
    return agg.select("sector", "industry", "month", "banks",
                      round2_half_even(F.col("c")).alias("avg_close_price"),
                      round2_half_even(F.col("v")).alias("avg_volume"))


def traded_value_by_country(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per country and month: banks, symbol-days and total close times volume."""
    j = prices.join(profiles.select("symbol", "country"), "symbol")
    return (j.groupBy("country", month_start(F.col("date")).alias("month"))
            .agg(F.countDistinct("symbol").alias("banks"), F.count(F.lit(1)).alias("days"),
                 F.sum(F.col("close_price") * F.col("volume")).alias("traded_value")))


# -- jobs ---------------------------------------------------------------------

def daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Close-to-close return of each bank from its previous silver trading day."""
    return returns(silver_prices(spark, base))


def monthly_returns_by_bank(spark: SparkSession, base: str) -> DataFrame:
    """Per bank and month, the first and last close and the return between them."""
    return monthly_returns(silver_prices(spark, base))


def rolling_volatility_20d(spark: SparkSession, base: str) -> DataFrame:
    """Per bank and day, the standard deviation of its last 20 daily returns."""
    return rolling_volatility(returns(silver_prices(spark, base)))


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """Per bank and day, the 20- and 50-row moving averages of the close."""
    return moving_averages_of(silver_prices(spark, base))


def trading_day_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Holes in each bank's silver price history longer than a long weekend."""
    return gaps(silver_prices(spark, base))


def top_volume_days(spark: SparkSession, base: str) -> DataFrame:
    """Per bank, the three silver trading days with the highest volume."""
    return top_volume(silver_prices(spark, base))


def market_cap_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per bank and month, the market value at the month's last close."""
    return market_caps(silver_prices(spark, base), silver_of(spark, base, "fundamentals"))


def market_cap_rank_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per month, the ten banks with the largest market value."""
    return market_cap_ranks(market_caps(silver_prices(spark, base), silver_of(spark, base, "fundamentals")))


def price_bar_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Silver bars that break basic price logic or carry zero-filled values."""
    return bar_anomalies(silver_prices(spark, base))


def stale_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Tracked banks whose silver prices stop well before the newest silver day."""
    last = silver_prices(spark, base).groupBy("symbol").agg(F.max("date").alias("date"))
    last = TableStore(spark, fresh_folder(spark, "audit")).write("last_price_days", last)
    return stale(last, read_tracked(spark, base), last.agg(F.max("date")).first()[0])


def fundamentals_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Per bank, leverage and capital-spending ratios and market value at the latest close."""
    return ratios(silver_of(spark, base, "fundamentals"), silver_prices(spark, base))


def monthly_summary_by_sector(spark: SparkSession, base: str) -> DataFrame:
    """Per sector, industry and month: number of banks, mean close and mean volume."""
    return by_sector(silver_prices(spark, base), silver_of(spark, base, "basic_info"))


def monthly_traded_value_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Per country and month, the total traded value of the banks domiciled there."""
    return traded_value_by_country(silver_prices(spark, base), silver_of(spark, base, "basic_info"))
