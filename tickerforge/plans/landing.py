"""Landing: keyed, typed tables loaded run by run, all or nothing per run.

A run is every capture sharing a ``run_id``; runs apply in order of their
first capture time, then id.  The load is computed set-based instead of run
after run:

* whether a run is rejected depends only on its own records (length and type
  rules) and on which symbols have a profile (foreign keys), never on the
  values earlier runs stored, so all runs are judged in one pass;
* an upsert overwrites every non-key column, so the final row of a key is its
  last record among accepted runs, ordered by (run, capture time, position),
  which is one latest-per-key aggregate with partial aggregation;
* a surrogate id is fixed when a key is first inserted, so ids follow the
  first accepting run of each key: stored ids are kept, and new keys get ids
  above every stored id, increasing with the run that inserted them.

Records with a NULL key part never match another row (UNIQUE treats NULLs as
distinct) and are inserted by every accepted run that carries them.

The five tables of a load are written as one stored set, current only after
all five are written, so readers never see a half-applied load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.functions.dates import latest_instant
from tickerforge.operators.numbering import dense_numbers
from tickerforge.plans.extract import (basic_info_records, fundamentals_records, holder_records, price_records,
                                       rating_records)
from tickerforge.sources.raw import replicate, write_raw
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import read_payloads, read_tracked
from tickerforge.specs import BASIC_INFO, ENTITIES, FUNDAMENTALS, HOLDERS, PRICE_DATA, RATINGS, Entity

LANDING = "landing"
VIOLATIONS = "landing_violations"
RUNS = "landing_runs"
RECORDS = "extracted_records"
INT_RANGE = (-(2 ** 31), 2 ** 31 - 1)
_TYPES = {"string": T.StringType, "int": T.IntegerType, "bigint": T.LongType, "double": T.DoubleType,
          "date": T.DateType}
_W = "__w"


# -- records ------------------------------------------------------------------

def run_records(payloads: DataFrame) -> dict[str, DataFrame]:
    """The five record sets of all captures, each with run_id, capture_id, pos and captured_at."""
    no_pos = F.lit(None).cast("int").alias("pos")
    return {
        BASIC_INFO.name: basic_info_records(payloads).select("*", no_pos),
        PRICE_DATA.name: price_records(payloads),
        FUNDAMENTALS.name: fundamentals_records(payloads).select("*", no_pos),
        HOLDERS.name: holder_records(payloads),
        RATINGS.name: rating_records(payloads),
    }


def run_order(payloads: DataFrame) -> DataFrame:
    """Per run: its first capture time and ``run_key``, the struct (run_start, run_id).

    Runs apply in ``run_key`` order.  Comparing the struct directly needs no
    numbering of runs, so no step ever sorts all runs in one task.
    """
    runs = payloads.groupBy("run_id").agg(F.min("captured_at").alias("run_start"))
    return runs.select("run_id", "run_start", F.struct("run_start", "run_id").alias("run_key"))


def stored_key():
    """The run key of rows stored before a load: earlier than every run."""
    return F.struct(F.lit("0001-01-01 00:00:00").cast("timestamp").alias("run_start"),
                    F.lit(-1).cast("bigint").alias("run_id"))


# -- checks -------------------------------------------------------------------

def _rules(entity: Entity) -> list[tuple[str, object]]:
    sym = F.col("symbol")
    rules: list[tuple[str, object]] = []
    too_long = F.length(sym) > entity.length_limits["symbol"]
    rules.append(("symbol", (sym.isNull() | too_long) if entity is BASIC_INFO else too_long))
    for col, limit in entity.length_limits.items():
        if col != "symbol":
            rules.append((col, F.length(F.col(col)) > limit))
    if entity is BASIC_INFO:
        e = F.col("employee_count")
        rules.append(("employee_count", (e < INT_RANGE[0]) | (e > INT_RANGE[1])))
    return rules


def constraint_violations(records: dict[str, DataFrame]) -> DataFrame:
    """One row per record and broken landing rule: run_id, entity, capture_id, pos, rule."""
    parts = []
    for name, df in records.items():
        flags = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in _rules(ENTITIES[name])])
        broken = F.filter(flags, lambda r: r.isNotNull())
        parts.append(df.select("run_id", F.lit(name).alias("entity"), "capture_id", "pos",
                               F.explode(broken).alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(records: dict[str, DataFrame], order: DataFrame, constraint_bad: DataFrame,
                           stored_profiles: DataFrame | None = None) -> DataFrame:
    """Child records whose non-NULL symbol has no profile stored or in the same run.

    A profile counts when stored before the load, when it comes with the same
    run, or when an earlier run that passes the landing rules stored it.
    Every child record's symbol is its capture's symbol and every capture
    yields a profile record of its run, so a run that passes the rules never
    depends on another run's profiles and this single pass is exact.
    """
    clean_runs = order.join(constraint_bad.select("run_id").distinct(), "run_id", "left_anti")
    profiles = records[BASIC_INFO.name].where(F.col("symbol").isNotNull()).select("run_id", "symbol").distinct()
    known = (profiles.join(clean_runs, "run_id").groupBy("symbol").agg(F.min("run_key").alias("known_from")))
    if stored_profiles is not None:
        known = known.unionByName(stored_profiles.select("symbol", stored_key().alias("known_from")))
    parts = [records[name].where(F.col("symbol").isNotNull())
             .select("run_id", F.lit(name).alias("entity"), "capture_id", "pos", "symbol")
             for name in (PRICE_DATA.name, FUNDAMENTALS.name, HOLDERS.name, RATINGS.name)]
    children = parts[0]
    for p in parts[1:]:
        children = children.unionByName(p)
    child = children.join(profiles, ["run_id", "symbol"], "left_anti").join(order.select("run_id", "run_key"),
                                                                            "run_id")
    orphan = child.join(known.alias("k"), (child["symbol"] == F.col("k.symbol"))
                        & (F.col("k.known_from") < child["run_key"]), "left_anti")
    return orphan.select("run_id", "entity", "capture_id", "pos")


def judge_runs(order: DataFrame, constraint_bad: DataFrame, fk_bad: DataFrame) -> DataFrame:
    """Per run: accepted, and the number of distinct records breaking at least one rule."""
    bad = (constraint_bad.select("run_id", "entity", "capture_id", "pos")
           .unionByName(fk_bad.select("run_id", "entity", "capture_id", "pos"))
           .distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("violations")))
    return (order.join(bad, "run_id", "left")
            .select("run_id", "run_start", "run_key", (F.col("violations").isNull()).alias("accepted"),
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")))


# -- upserts ------------------------------------------------------------------

def typed_values(entity: Entity) -> list:
    out = []
    for name, dtype in entity.landing_columns:
        if name == "id":
            continue
        c = F.col(name)
        if dtype == "date":
            c = F.to_date(c, "yyyy-MM-dd")
        elif dtype == "int":
            c = c.cast("int")
        out.append(c.alias(name))
    return out


def upsert(entity: Entity, records: DataFrame, accepted: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The landing table after applying the accepted runs' records on top of ``stored``.

    Columns: the landing columns, plus first_run_id (the run that inserted
    the key; NULL for rows stored before without one) and written_by (the key
    of the run that wrote the row).  A run never replaces what a later run
    wrote, in whatever order they are loaded.
    """
    values = [n for n, _ in entity.landing_columns if n != "id"]
    recs = (records.join(accepted.select("run_id", "run_key"), "run_id")
            .select(*typed_values(entity), "run_key", "captured_at", "capture_id", "pos",
                    F.lit(None).cast("bigint").alias("id"), F.col("run_id").alias("first_run_id"), F.col("run_key").alias("first_seq")))
    rows = recs
    if stored is not None:
        writer = F.coalesce("written_by", stored_key()) if "written_by" in stored.columns else stored_key()
        st = stored.select(*values,
                           writer.alias("run_key"), stored_key().alias("first_seq"), F.lit(None).cast("timestamp").alias("captured_at"),
                           F.lit(None).cast("bigint").alias("capture_id"), F.lit(None).cast("int").alias("pos"),
                           (F.col("id") if entity.has_id else F.lit(None)).cast("bigint").alias("id"),
                           (F.col("first_run_id") if "first_run_id" in stored.columns else F.lit(None))
                           .cast("bigint").alias("first_run_id"))
        rows = st.unionByName(recs)

    keys = list(entity.landing_key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    order_fields = ["run_key", "captured_at", "pos", "capture_id"]
    rest = [v for v in values if v not in keys]
    latest = (rows.where(~any_null).groupBy(*keys).agg(
        F.max(F.struct(*order_fields, *rest)).alias(_W),
        F.max("id").alias("kept_id"),
        F.min("first_seq").alias("first_seq"),
        F.min_by("first_run_id", "first_seq").alias("first_run_id"))
        .select(*keys, *[F.col(f"{_W}.{c}").alias(c) for c in rest], "kept_id", "first_seq", "first_run_id",
                F.col(f"{_W}.run_key").alias("written_by"),
                F.col(f"{_W}.capture_id").alias("capture_id"), F.col(f"{_W}.pos").alias("pos")))
    loose = rows.where(any_null).select(*keys, *rest, F.col("id").alias("kept_id"), "first_seq", "first_run_id",
                                        F.col("run_key").alias("written_by"), "capture_id", "pos")
    table = latest.unionByName(loose)
    if not entity.has_id:
        return table.select(*values, "first_run_id", "written_by")
    return assign_ids(table, stored).select("id", *values, "first_run_id", "written_by")


def assign_ids(table: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Keep stored ids; number new keys above every stored id, in order of the run that inserted them.

    New ids are dense and follow (first run, key), numbered in parallel, so
    a first run that inserts most keys is still spread over many tasks.
    """
    spark = table.sparkSession
    # Stored, since new and kept keys and the numbering each read it.
    table = TableStore(spark, fresh_folder(spark, "upsert")).write("merged", table)
    # One scalar: the largest stored id.
    top = stored.agg(F.max("id")).first()[0] if stored is not None else None
    new = table.where(F.col("kept_id").isNull())
    order = ["first_seq", *[c for c in table.columns if c not in ("kept_id", "first_seq", "first_run_id", "written_by")]]
    numbered = dense_numbers(spark, new, order, "id", start=int(top or 0) + 1)
    kept = table.where(F.col("kept_id").isNotNull()).withColumn("id", F.col("kept_id"))
    return kept.unionByName(numbered.select(*kept.columns))


def run_history(records: dict[str, DataFrame], runs: DataFrame,
                stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per accepted run and landing table: keys the run inserted and keys it updated.

    A key is inserted by the first accepted run that writes it and updated by
    every later accepted run that writes it; keys stored before the load
    already exist.  A record with a NULL key part never matches a stored row,
    so each such record is an insert.  Everything is a grouped count with
    partial aggregation: no join or window on the key, so a hot symbol is
    reduced map-side.
    """
    accepted = runs.where("accepted").select("run_id", "run_key")
    parts = []
    for name, df in records.items():
        keys = list(ENTITIES[name].landing_key)
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        mine = df.join(accepted, "run_id")
        keyed = mine.where(~any_null)
        writers = keyed.select("run_key", F.lit(False).alias("before"), *keys)
        if stored is not None and stored.get(name) is not None:
            writers = writers.unionByName(stored[name].where(~any_null).select(
                stored_key().alias("run_key"), F.lit(True).alias("before"), *keys))
        firsts = writers.groupBy(*keys).agg(F.min("run_key").alias("first"), F.max("before").alias("before"))
        inserted = (firsts.where(~F.col("before")).select(F.col("first.run_id").alias("run_id"))
                    .groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted")))
        touched = (keyed.select("run_id", *keys).distinct()
                   .groupBy("run_id").agg(F.count(F.lit(1)).alias("touched")))
        loose = mine.where(any_null).groupBy("run_id").agg(F.count(F.lit(1)).alias("loose"))
        counts = (touched.join(inserted, "run_id", "full").join(loose, "run_id", "full")
                  .select("run_id", F.lit(name).alias("table_name"),
                          (F.coalesce(F.col("inserted"), F.lit(0)) + F.coalesce(F.col("loose"), F.lit(0)))
                          .alias("inserted"),
                          (F.coalesce(F.col("touched"), F.lit(0)) - F.coalesce(F.col("inserted"), F.lit(0)))
                          .alias("updated")))
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    grid = accepted.select("run_id", F.explode(F.array(*[F.lit(n) for n in records])).alias("table_name"))
    return (grid.join(out, ["run_id", "table_name"], "left")
            .select("run_id", "table_name", F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
                    F.coalesce(F.col("updated"), F.lit(0)).cast("bigint").alias("updated")))


# -- the load -----------------------------------------------------------------

@dataclass
class LandingLoad:
    tables: dict[str, DataFrame]
    runs: DataFrame
    constraint_violations: DataFrame
    fk_violations: DataFrame
    records: dict[str, DataFrame]
    stored: dict[str, DataFrame] | None = None


def load_runs(payloads: DataFrame, stored: dict[str, DataFrame] | None = None) -> LandingLoad:
    """Judge every run and apply the accepted ones on top of the stored landing tables (lazy)."""
    records = run_records(payloads)
    order = run_order(payloads)
    bad = constraint_violations(records)
    fk = foreign_key_violations(records, order, bad, stored[BASIC_INFO.name] if stored else None)
    runs = judge_runs(order, bad, fk)
    accepted = runs.where("accepted")
    tables = {name: upsert(ENTITIES[name], records[name], accepted, stored.get(name) if stored else None)
              for name in ENTITIES}
    return LandingLoad(tables, runs, bad, fk, records, stored)


def landing_store(spark: SparkSession, warehouse: str | None = None) -> TableStore:
    return TableStore(spark, warehouse or fresh_folder(spark, "warehouse"))


def run_landing_load(spark: SparkSession, payloads: DataFrame, store: TableStore,
                     mark: str | None = None) -> LandingLoad:
    """Load all runs into the stored landing set and record the outcome.

    Violations are written first and the run outcomes are judged from the
    stored violations; the upserts then read the stored outcomes, so the
    checks run once however many tables are written.  The five tables are
    written as one set.  Everything returned is read back from the store.
    ``mark`` names the micro-batch that brought the captures, if any: its
    replay finds every write in place.
    """
    stored = None
    if store.exists(LANDING):
        stored = {name: store.read_set(LANDING, name) for name in ENTITIES}
    records = store.write_set(RECORDS, run_records(payloads), mark)
    order = store.write(f"{RUNS}_order", run_order(payloads), mark)
    bad = constraint_violations(records)
    fk = foreign_key_violations(records, order, bad, stored[BASIC_INFO.name] if stored else None)
    violations = store.write(VIOLATIONS, bad.select("run_id", "entity", "capture_id", "pos", "rule").unionByName(
        fk.select("run_id", "entity", "capture_id", "pos", F.lit("foreign_key").alias("rule"))), mark)
    bad = violations.where(F.col("rule") != "foreign_key")
    fk = violations.where(F.col("rule") == "foreign_key")
    runs = store.write(RUNS, judge_runs(order, bad, fk), mark)
    accepted = runs.where("accepted")
    tables = store.write_set(LANDING, {
        name: upsert(ENTITIES[name], records[name], accepted, stored.get(name) if stored else None)
        for name in ENTITIES}, mark)
    return LandingLoad(tables, runs, bad, fk, records, stored)


def landing_schema(entity: Entity) -> T.StructType:
    """The stored landing table: the landing columns plus the runs that inserted each key and wrote its row."""
    fields = [T.StructField(n, _TYPES[t](), n != "id") for n, t in entity.landing_columns]
    run = T.StructType([T.StructField("run_start", T.TimestampType()), T.StructField("run_id", T.LongType())])
    return T.StructType(fields + [T.StructField("first_run_id", T.LongType()), T.StructField("written_by", run)])


def create_landing(spark: SparkSession, store: TableStore) -> dict[str, DataFrame]:
    """Create the five landing tables empty when missing; existing tables are left as they are."""
    if store.exists(LANDING):
        return {name: store.read_set(LANDING, name) for name in ENTITIES}
    empty = {name: spark.createDataFrame([], landing_schema(e)) for name, e in ENTITIES.items()}
    return store.write_set(LANDING, empty)


def _landing(spark: SparkSession, base: str) -> LandingLoad:
    store = landing_store(spark)
    create_landing(spark, store)
    return run_landing_load(spark, read_payloads(spark, base), store)


def landing_columns(entity: Entity, df: DataFrame) -> DataFrame:
    return df.select(*entity.landing_names)


# -- jobs ---------------------------------------------------------------------

def landing_load_runs(spark: SparkSession, base: str) -> DataFrame:
    """Load each run all or nothing and report which runs were accepted."""
    return _landing(spark, base).runs.select("run_id", "accepted", "violations")


def landing_run_history(spark: SparkSession, base: str) -> DataFrame:
    """For each accepted run and landing table, how many keys the run inserted and how many it updated."""
    load = _landing(spark, base)
    return run_history(load.records, load.runs, load.stored)


def check_landing_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Extracted records that the typed, length-limited landing tables would refuse."""
    payloads = read_payloads(spark, base)
    return constraint_violations(run_records(payloads))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Child records whose symbol has no profile, neither stored nor in the same run."""
    payloads = read_payloads(spark, base)
    records = landing_store(spark).write_set(RECORDS, run_records(payloads))
    order = run_order(payloads)
    return foreign_key_violations(records, order, constraint_violations(records))


def upsert_basic_info(spark: SparkSession, base: str) -> DataFrame:
    """Current profile per symbol after all accepted runs."""
    return landing_columns(BASIC_INFO, _landing(spark, base).tables[BASIC_INFO.name])


def upsert_price_data(spark: SparkSession, base: str) -> DataFrame:
    """One daily bar per symbol and date after all accepted runs."""
    return landing_columns(PRICE_DATA, _landing(spark, base).tables[PRICE_DATA.name])


def upsert_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    """Current balance-sheet figures per symbol after all accepted runs."""
    return landing_columns(FUNDAMENTALS, _landing(spark, base).tables[FUNDAMENTALS.name])


def upsert_holders(spark: SparkSession, base: str) -> DataFrame:
    """One position per symbol, report date and holder after all accepted runs."""
    return landing_columns(HOLDERS, _landing(spark, base).tables[HOLDERS.name])


def upsert_ratings(spark: SparkSession, base: str) -> DataFrame:
    """One analyst action per symbol, day and firm after all accepted runs."""
    return landing_columns(RATINGS, _landing(spark, base).tables[RATINGS.name])


def assign_surrogate_ids(spark: SparkSession, base: str) -> DataFrame:
    """The surrogate id of every stored price key and the run that first inserted it."""
    return _landing(spark, base).tables[PRICE_DATA.name].select("symbol", "date", "id", "first_run_id")


def cascade_delete(tables: dict[str, DataFrame], deleted: DataFrame) -> dict[str, DataFrame]:
    """Drop every row of the deleted symbols from the five landing tables."""
    keys = deleted.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return {name: df.join(keys, "symbol", "left_anti") for name, df in tables.items()}


def cascade_delete_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Delete removed symbols from all five landing tables; report rows before, deleted and after."""
    store = landing_store(spark)
    load = run_landing_load(spark, read_payloads(spark, base), store)
    removed = read_tracked(spark, base).where(F.col("removed_on").isNotNull())
    after = store.write_set(LANDING, cascade_delete(load.tables, removed))
    return (row_counts(load.tables, "rows_before").join(row_counts(after, "rows_after"), "table_name")
            .select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
                    "rows_after"))


def row_counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Rows per table; an empty table counts 0."""
    parts = [df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table_name"), name) for t, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def replicate_landing_to_raw(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Copy every landing row into its raw table as one JSON envelope; returns all envelopes.

    ``run_ts`` is the replication time; by default the time of the last
    capture loaded, so that a repeated job stamps the same time.
    """
    payloads = read_payloads(spark, base)
    store = landing_store(spark)
    load = run_landing_load(spark, payloads, store)
    if run_ts is None:
        run_ts = latest_instant(payloads, "captured_at")
    written = write_raw(store, replicate({n: landing_columns(ENTITIES[n], df) for n, df in load.tables.items()},
                                         run_ts))
    parts = [df.select(F.lit(name).alias("table_name"), *df.columns) for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
