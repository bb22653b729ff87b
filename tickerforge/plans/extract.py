"""Extraction: captured provider responses to five record sets.

Each capture row holds a profile struct and three arrays.  Profiles and
fundamentals are projections of the struct; bars, holders and analyst actions
are ``posexplode``s of the arrays, keeping the element position as the arrival
order inside a capture.  Every capture is an independent row, so extraction
is a narrow, shuffle-free map over the payload files.

Dates are the first ten characters of the provider's ISO text: the exchange-
local calendar day, with no time-zone conversion.  A bad bar date fails the
whole job; a bad holder or action date drops that capture's whole section,
which ``section_errors`` lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.functions.dates import checked_day_text, day_prefix, is_valid_day, utc_day
from tickerforge.sources.tables import read_payloads, read_tracked
from tickerforge.specs import PRICE_WINDOW

CAPTURE = ["capture_id", "run_id", "captured_at"]


def current_symbols(tracked: DataFrame) -> DataFrame:
    """Symbols still tracked (not removed)."""
    return tracked.where(F.col("removed_on").isNull()).select("symbol")


def universe(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Captures of currently tracked symbols; exact symbol match."""
    return (payloads.join(current_symbols(tracked), "symbol", "left_semi")
            .select("capture_id", "run_id", "captured_at", "symbol"))


def basic_info_records(payloads: DataFrame) -> DataFrame:
    """One profile record per capture, NULLs where the profile or a field is missing."""
    i = F.col("info")
    return payloads.select(
        *CAPTURE, "symbol",
        i["industry"].alias("industry"), i["sector"].alias("sector"),
        i["fullTimeEmployees"].alias("employee_count"), i["city"].alias("city"), i["phone"].alias("phone"),
        i["state"].alias("state"), i["country"].alias("country"), i["website"].alias("website"),
        i["address1"].alias("address"),
    )


def fundamentals_records(payloads: DataFrame) -> DataFrame:
    """One balance-sheet record per capture; capital spending keeps its sign."""
    i = F.col("info")
    return payloads.select(
        *CAPTURE, "symbol",
        i["totalAssets"].alias("assets"), i["totalDebt"].alias("debt"),
        i["capitalExpenditures"].alias("invested_capital"), i["sharesOutstanding"].alias("shares_issued"),
    )


def price_records(payloads: DataFrame, window: tuple[str, str] = PRICE_WINDOW) -> DataFrame:
    """One bar per history element whose local day lies in [start, end).

    Every element's date is validated before the window applies, so one bad
    date anywhere fails the job.
    """
    start, end = window
    bars = payloads.select(*CAPTURE, "symbol", F.posexplode("history").alias("pos", "bar"))
    b = F.col("bar")
    out = bars.select(
        *CAPTURE, "pos", "symbol",
        checked_day_text(day_prefix(b["Date"]), "bar").alias("date"),
        b["Open"].alias("open"), b["High"].alias("high"), b["Low"].alias("low"), b["Close"].alias("close"),
        b["Volume"].alias("volume"),
    )
    return out.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))


def _all_days_valid(arr: str, field: str) -> Column:
    return F.forall(arr, lambda e: is_valid_day(day_prefix(e[field])))


def holder_records(payloads: DataFrame) -> DataFrame:
    """One record per holder element, for captures whose holder dates are all valid."""
    ok = payloads.where(F.col("institutional_holders").isNotNull()
                        & _all_days_valid("institutional_holders", "Date Reported"))
    rows = ok.select(*CAPTURE, "symbol", F.posexplode("institutional_holders").alias("pos", "h"))
    h = F.col("h")
    return rows.select(*CAPTURE, "pos", "symbol", day_prefix(h["Date Reported"]).alias("date"),
                       h["Holder"].alias("holder"), h["Shares"].alias("shares"), h["Value"].alias("value"))


def rating_records(payloads: DataFrame) -> DataFrame:
    """One record per analyst action, newest first as given, for captures whose dates are all valid."""
    ok = payloads.where(F.col("upgrades_downgrades").isNotNull()
                        & _all_days_valid("upgrades_downgrades", "GradeDate"))
    rows = ok.select(*CAPTURE, "symbol", F.posexplode("upgrades_downgrades").alias("pos", "a"))
    a = F.col("a")
    return rows.select(*CAPTURE, "pos", "symbol", day_prefix(a["GradeDate"]).alias("date"),
                       a["Firm"].alias("firm"), a["ToGrade"].alias("to_grade"), a["FromGrade"].alias("from_grade"),
                       a["Action"].alias("action"))


def section_errors(payloads: DataFrame) -> DataFrame:
    """Holder and rating sections dropped because an element's date is invalid."""
    def bad(arr: str, field: str, section: str) -> DataFrame:
        n = F.size(F.filter(arr, lambda e: ~is_valid_day(day_prefix(e[field]))))
        return (payloads.where(F.col(arr).isNotNull())
                .select("capture_id", "symbol", F.lit(section).alias("section"), n.cast("bigint").alias("bad_elements"))
                .where(F.col("bad_elements") > 0))
    return bad("institutional_holders", "Date Reported", "holders").unionByName(
        bad("upgrades_downgrades", "GradeDate", "upgrades_downgrades"))


# -- jobs ---------------------------------------------------------------------

def extract_universe(spark: SparkSession, base: str) -> DataFrame:
    """Captures of the symbols that are currently tracked."""
    return universe(read_payloads(spark, base), read_tracked(spark, base))


def extract_basic_info(spark: SparkSession, base: str) -> DataFrame:
    """One profile record per capture."""
    return basic_info_records(read_payloads(spark, base))


def extract_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    """One balance-sheet record per capture."""
    return fundamentals_records(read_payloads(spark, base)).drop("run_id", "captured_at")


def extract_price_data(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars of the extraction window, one per history element."""
    return price_records(read_payloads(spark, base)).drop("run_id", "captured_at")


def extract_holders(spark: SparkSession, base: str) -> DataFrame:
    """Institutional-holder records of captures whose holder dates are all valid."""
    return holder_records(read_payloads(spark, base)).drop("run_id", "captured_at")


def extract_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Analyst-action records of captures whose action dates are all valid."""
    return rating_records(read_payloads(spark, base)).drop("run_id", "captured_at")


def extract_section_errors(spark: SparkSession, base: str) -> DataFrame:
    """The holder and rating sections dropped from extraction."""
    return section_errors(read_payloads(spark, base))


def tracked_universe_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How the tracked symbol list and the captured symbols relate, per symbol."""
    payloads = read_payloads(spark, base)
    tracked = read_tracked(spark, base).select("symbol", "removed_on", F.lit(True).alias("listed"))
    caps = payloads.groupBy("symbol").agg(F.count(F.lit(1)).alias("captures"),
                                          F.max("captured_at").alias("last_captured_at"))
    after_removal = (payloads.join(tracked.where(F.col("removed_on").isNotNull()), "symbol")
                     .where(utc_day(F.col("captured_at")) > F.col("removed_on"))
                     .select("symbol").distinct().withColumn("after_removal", F.lit(True)))
    both = (tracked.join(caps, "symbol", "full_outer").join(after_removal, "symbol", "left"))
    captured = F.coalesce(F.col("captures"), F.lit(0)) > 0
    status = (F.when(F.col("listed").isNull(), F.lit("untracked_captured"))
              .when(F.col("removed_on").isNull() & captured, F.lit("tracked_captured"))
              .when(F.col("removed_on").isNull(), F.lit("tracked_not_captured"))
              .when(F.coalesce(F.col("after_removal"), F.lit(False)), F.lit("removed_captured"))
              .otherwise(F.lit("removed")))
    return both.select("symbol", status.alias("status"),
                       F.coalesce(F.col("captures"), F.lit(0)).cast("bigint").alias("captures"),
                       "last_captured_at")
