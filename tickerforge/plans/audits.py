"""Audits of the raw layer and of captured histories, plus sketch-based summaries.

All of them are grouped aggregates with partial aggregation, so a symbol or
key that carries a large share of the envelopes is reduced on the map side
before any shuffle.  Where a sequence per key is needed (profile versions),
the key's timeline is cut into days first so no single task scans a busy
key's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.dates import is_valid_day, month_start, utc_day, utc_hour
from tickerforge.functions.json_fields import kind_schema, parse_texts, single_object, value_kind
from tickerforge.plans.bronze import bronze
from tickerforge.plans.extract import price_records
from tickerforge.plans.silver import silver_prices
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import envelope_digest, read_payloads, read_raw
from tickerforge.specs import BASIC_INFO, ENTITIES, PRICE_DATA, Entity

NATURAL_KEYS = {
    "basic_info": ("symbol",),
    "price_data": ("symbol", "date"),
    "fundamentals": ("symbol",),
    "holders": ("symbol", "date", "holder"),
    "upgrades_downgrades": ("symbol", "date", "firm"),
}

PROFILE_ATTRS = ("industry", "sector", "employee_count", "city", "phone", "state", "country", "website", "address")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_quality(raw: DataFrame, entity: Entity) -> DataFrame:
    """Per expected JSON key: envelopes, and how many miss it, hold null, or hold the wrong JSON type.

    Each text is parsed once for all keys, and one aggregate counts them all.
    """
    keys = entity.json_keys
    parsed = (raw.select(parse_texts(F.col("_airbyte_data"), kind_schema(keys)).alias("parsed"))
              .select(single_object(F.col("parsed")).alias("parsed")))
    kinds = parsed.select(*[value_kind(F.col("parsed").getField(k)).alias(k) for k in keys])
    counts = []
    for k in keys:
        expected = "number" if k in entity.json_numeric_keys else "string"
        counts.append(F.struct(F.lit(k).alias("json_key"), F.count(F.lit(1)).alias("envelopes"),
                               F.count_if(F.col(k) == "missing").alias("missing"),
                               F.count_if(F.col(k) == "null").alias("nulls"),
                               F.count_if(~F.col(k).isin("missing", "null", expected)).alias("wrong_type")))
    return (kinds.agg(F.array(*counts).alias("counts"))
            .select(F.lit(entity.name).alias("table_name"), F.inline("counts")))


def duplicates(raw: DataFrame, entity: Entity) -> DataFrame:
    """Outright repeated envelopes, and natural keys carried by several bronze versions.

    One scan and a chain of grouped counts: copies of an envelope (told apart
    by a digest, so its text is not shuffled), then bronze versions, then keys.
    """
    b = bronze(raw, entity, keep_envelope=True)
    copies = (b.groupBy(*entity.bronze_columns, envelope_digest().alias("digest"))
              .agg(F.count(F.lit(1)).alias("envelopes")))
    sums = [F.sum("envelopes").alias("envelopes"), F.sum("different").alias("different")]
    versions = copies.withColumn("different", F.lit(1)).groupBy(*entity.bronze_columns).agg(*sums)
    per_key = versions.groupBy(*NATURAL_KEYS[entity.name]).agg(F.count(F.lit(1)).alias("versions"), *sums)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return per_key.agg(count(F.sum("envelopes")).alias("envelopes"),
                       count(F.sum(F.col("envelopes") - F.col("different"))).alias("repeated_envelopes"),
                       F.count(F.lit(1)).alias("keys"), F.count_if(F.col("versions") > 1).alias("multi_version_keys"),
                       count(F.max("envelopes")).alias("max_envelopes_per_key")).select(
        F.lit(entity.name).alias("table_name"), "*")


def arrival_lags(raw: DataFrame) -> DataFrame:
    """Per symbol and month of the bar date: envelopes, lower median and largest arrival lag in days."""
    b = bronze(raw, PRICE_DATA, keep_envelope=True).where(is_valid_day(F.col("date")))
    day = F.to_date("date", "yyyy-MM-dd")
    lag = F.datediff(utc_day(F.col("_airbyte_extracted_at")), day)
    rows = b.select("symbol", month_start(day).alias("month"), lag.alias("lag"))
    return (rows.groupBy("symbol", "month")
            .agg(F.count(F.lit(1)).alias("envelopes"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_lag_days"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def profile_versions(raw: DataFrame) -> DataFrame:
    """Versions of each symbol's profile with validity intervals.

    A version starts at an envelope whose nine attributes differ from the
    previous envelope's (by extraction time, then raw id).  Exact copies of an
    envelope are collapsed first, with map-side partial aggregation, since a
    copy never starts a version.  Every window is over (symbol, UTC hour) or
    over a one-row-per-hour summary of a symbol, so no task holds a busy
    symbol's whole history: the first envelope of an hour is compared with the
    last envelope of the symbol's previous hour, and the last version of an
    hour ends where the next hour's first version starts.
    """
    b = bronze(raw, BASIC_INFO, keep_envelope=True)
    attrs = F.struct(*[F.col(a) for a in PROFILE_ATTRS])
    rows = (b.select("symbol", attrs.alias("attrs"), F.col("_airbyte_extracted_at").alias("ts"),
                     F.col("_airbyte_raw_id").alias("rid"))
            .distinct()
            .withColumn("slot", utc_hour(F.col("ts"))))
    in_slot = Window.partitionBy("symbol", "slot").orderBy("ts", "rid")
    rows = rows.select("*", F.lag("attrs").over(in_slot).alias("prev_attrs"))
    slot_last = rows.groupBy("symbol", "slot").agg(F.max_by("attrs", F.struct("ts", "rid")).alias("last_attrs"))
    prev_slot = slot_last.select("symbol", "slot",
                                 F.lag("last_attrs").over(Window.partitionBy("symbol").orderBy("slot"))
                                 .alias("prev_slot_attrs"))
    rows = rows.join(prev_slot, ["symbol", "slot"])
    prev = F.coalesce(F.col("prev_attrs"), F.col("prev_slot_attrs"))
    starts = rows.where(prev.isNull() | (F.col("attrs") != prev)).select("symbol", "slot", "attrs", "ts", "rid")
    # valid_to: the next start in the same hour, else the first start of the next hour that has one.
    next_in_slot = F.lead("ts").over(Window.partitionBy("symbol", "slot").orderBy("ts", "rid"))
    slot_first = starts.groupBy("symbol", "slot").agg(F.min("ts").alias("first_ts"))
    next_slot = slot_first.select("symbol", "slot", F.lead("first_ts").over(
        Window.partitionBy("symbol").orderBy("slot")).alias("next_slot_ts"))
    v = (starts.select("symbol", "slot", "attrs", "ts", next_in_slot.alias("next_in_slot"))
         .join(next_slot, ["symbol", "slot"])
         .select("symbol", "attrs", F.col("ts").alias("valid_from"),
                 F.coalesce("next_in_slot", "next_slot_ts").alias("valid_to")))
    return v.select("symbol", *[F.col(f"attrs.{a}").alias(a) for a in PROFILE_ATTRS], "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"))


def history_revisions(bars: DataFrame) -> DataFrame:
    """Daily bars seen with more than one combination of values across captures."""
    order = F.struct("captured_at", "pos")
    return (bars.groupBy("symbol", "date")
            .agg(F.countDistinct(F.struct("open", "high", "low", "close", "volume")).alias("versions"),
                 F.countDistinct("capture_id").alias("captures"), F.min_by("close", order).alias("first_close"),
                 F.max_by("close", order).alias("last_close"))
            .where(F.col("versions") > 1))


def volume_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: rows and approximate 50th, 90th and 99th volume percentiles (rank error <= rows/accuracy)."""
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    agg = prices.groupBy(month_start(F.col("date")).alias("month")).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("month", "rows", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def distinct_keys_per_day(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC extraction day: envelopes, and an HLL estimate of distinct (symbol, date) keys.

    The sketches hold 2^lg_k registers (relative error about 0.8% at 14) and
    keep exact coupon lists while a day's count is small.
    """
    b = bronze(raw, PRICE_DATA, keep_envelope=True)
    key = F.concat_ws("\u0000", F.col("symbol"), F.col("date"))
    return (b.groupBy(utc_day(F.col("_airbyte_extracted_at")).alias("sync_day"))
            .agg(F.count(F.lit(1)).alias("envelopes"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("bigint").alias("distinct_keys")))


def hot_symbols(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``min_share`` of all price envelopes, with their envelope counts."""
    counts = bronze(raw, PRICE_DATA).groupBy("symbol").agg(F.count(F.lit(1)).alias("est_envelopes"))
    spark = raw.sparkSession  # stored, so that the total does not scan the envelopes again
    counts = TableStore(spark, fresh_folder(spark, "audit")).write("symbol_envelopes", counts)
    total = counts.agg(F.sum("est_envelopes")).first()[0] or 0
    return counts.where(F.col("est_envelopes") >= F.lit(min_share * total))


# -- jobs ---------------------------------------------------------------------

def raw_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per raw table and expected JSON key: envelopes missing it, holding null, or of the wrong type."""
    return _union([key_quality(read_raw(spark, base, e.raw_table), e) for e in ENTITIES.values()])


def raw_duplicate_audit(spark: SparkSession, base: str) -> DataFrame:
    """Repetition in each raw table: repeated envelopes and keys with several versions."""
    return _union([duplicates(read_raw(spark, base, e.raw_table), e) for e in ENTITIES.values()])


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """How long raw price rows take to arrive after their trading day, per symbol and month."""
    return arrival_lags(read_raw(spark, base, PRICE_DATA.raw_table))


def profile_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Each bank's profile versions with validity intervals."""
    return profile_versions(read_raw(spark, base, BASIC_INFO.raw_table))


def capture_history_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars whose values changed between captures."""
    return history_revisions(price_records(read_payloads(spark, base)))


def approx_volume_quantiles_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per month, approximate median, 90th and 99th percentile of daily volume across banks."""
    return volume_quantiles(silver_prices(spark, base))


def approx_distinct_keys_per_sync_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC extraction day, the approximate number of distinct price keys received."""
    return distinct_keys_per_day(read_raw(spark, base, PRICE_DATA.raw_table))


def approx_hot_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Symbols that carry a large share of raw price envelopes."""
    return hot_symbols(read_raw(spark, base, PRICE_DATA.raw_table))
