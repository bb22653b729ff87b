"""What each run really changed in landing, and jobs driven by it.

Every run captures whole price histories again, so most records of a run equal
what is stored.  ``run_changes`` finds the rows that a run added or gave
another value, for all runs of a load at once; the refresh then copies,
merges and summarises those rows alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.dates import latest_instant
from tickerforge.operators.merge import row_changes
from tickerforge.plans.landing import (LANDING, LandingLoad, create_landing, landing_columns, row_counts, run_landing_load,
                                       stored_key, typed_values, upsert)
from tickerforge.plans.months import refresh_months
from tickerforge.sources.raw import envelope
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.sources.tables import read_payloads
from tickerforge.specs import ENTITIES, Entity

CHANGES = "landing_changes"
QUARANTINE = "landing_quarantine"
REPLAYED = "landing_replayed_captures"
PARTY = {"holders": "holder", "upgrades_downgrades": "firm"}


def whole_key(entity: Entity) -> Column:
    """True where no part of the landing key is NULL; only such rows can match a stored one."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in entity.landing_key])


def run_changes(records: Mapping[str, DataFrame], runs: DataFrame, stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One row per accepted run and landing row that it added or gave another value.

    NULL equals NULL, NaN equals NaN, and text compares exactly.  A record with
    a NULL key part is an insert each time.  A key's window holds one row per
    run that captured it, however often the run did.
    """
    accepted = runs.where("accepted").select("run_id", "run_key")
    parts = []
    for name, df in records.items():
        entity = ENTITIES[name]
        keys = list(entity.landing_key)
        rest = [c for c, _ in entity.landing_columns if c not in ("id", *keys)]
        rows = df.join(accepted, "run_id").select(*typed_values(entity), "run_key", "captured_at", "pos", "capture_id")
        last = (rows.where(whole_key(entity)).groupBy(*keys, "run_key")
                .agg(F.max(F.struct("captured_at", "pos", "capture_id", F.struct(*rest).alias("row"))).alias("last"))
                .select(*keys, "run_key", F.col("last.row").alias("row")))
        if stored is not None:
            last = last.unionByName(stored[name].where(whole_key(entity)).select(*keys, stored_key().alias("run_key"), F.struct(*rest).alias("row")))
        line = Window.partitionBy(*keys).orderBy("run_key")
        before = last.withColumn("before", F.lag("row").over(line)).where(F.col("run_key") != stored_key())
        changed = before.select("run_key", *keys, F.when(F.col("before").isNull(), "insert").when(
            ~F.col("row").eqNullSafe(F.col("before")), "update").alias("change")).where("change IS NOT NULL")
        loose = rows.where(~whole_key(entity)).select("run_key", *keys, F.lit("insert").alias("change"))
        date = F.col("date") if "date" in keys else F.lit(None).cast("date").alias("date")
        party = F.col(PARTY[name]) if name in PARTY else F.lit(None).cast("string")
        parts.append(changed.unionByName(loose).select(F.col("run_key.run_id").alias("run_id"), F.lit(name).alias("table_name"),
                                                       "symbol", date, party.alias("party"), "change"))
    return reduce(DataFrame.unionByName, parts)


def changed_rows(entity: Entity, table: DataFrame, changes: DataFrame, runs: DataFrame) -> DataFrame:
    """The landing rows that a load's changes name, as they are after the load."""
    named = [F.col("party").alias(c) if c == PARTY.get(entity.name) else F.col(c) for c in entity.landing_key]
    keys = changes.where(F.col("table_name") == entity.name).select(*named).distinct()
    # A row without a whole key is never rewritten: it is new if one of these runs inserted it.
    loose = table.where(~whole_key(entity)).join(runs.select(F.col("run_id").alias("first_run_id")), "first_run_id", "left_semi")
    return landing_columns(entity, table.join(keys, list(entity.landing_key), "left_semi")).unionByName(landing_columns(entity, loose))


def refresh_after_load(spark: SparkSession, payloads: DataFrame, store: TableStore) -> DataFrame:
    """Load the runs of ``payloads`` and refresh the warehouse for the landing rows they changed; returns the changes.

    Each raw table grows by the changed rows, stamped with the time of the last
    capture.  Silver and gold are stored by month, and only months with a
    changed row are written.  Runs that change nothing leave raw, silver and
    gold as they are.
    """
    create_landing(spark, store)
    load = run_landing_load(spark, payloads, store)
    changes = store.write(CHANGES, run_changes(load.records, load.runs, load.stored))
    if changes.isEmpty():
        return changes
    at = latest_instant(payloads, "captured_at")
    raws = {name: store.write(ENTITIES[name].raw_table, envelope(changed_rows(ENTITIES[name], table, changes, load.runs), ENTITIES[name], at))
            for name, table in load.tables.items()}
    refresh_months(spark, raws, store)
    return changes


def refresh_on_landing_change(spark: SparkSession, base: str) -> DataFrame:
    """Load all captured runs, refresh the warehouse for what they changed, and list the changes of each run."""
    return refresh_after_load(spark, read_payloads(spark, base), TableStore(spark, fresh_folder(spark, "warehouse")))


# -- rejected runs ------------------------------------------------------------------

def replay_rejected(payloads: DataFrame, store: TableStore, load: LandingLoad) -> dict[str, DataFrame]:
    """Apply the good captures of a load's rejected runs to the stored landing tables; returns the tables.

    A capture is bad when one of its records breaks a landing rule; it goes to
    the quarantine table with the rules it breaks.  Stored rows remember the
    run that wrote them, so a replayed record never replaces a later one.  A
    capture is replayed once, however often this runs.
    """
    rules = load.constraint_violations.groupBy("capture_id").agg(F.sort_array(F.collect_set(F.concat_ws(".", "entity", "rule"))).alias("rules"))
    bad = store.write(QUARANTINE, payloads.join(rules, "capture_id"))
    rejected = load.runs.where("NOT accepted")
    done = store.read_versions(REPLAYED)
    good = payloads.select("run_id", "capture_id").join(rejected, "run_id", "left_semi").join(bad, "capture_id", "left_anti")
    if done is not None:
        good = good.join(done, "capture_id", "left_anti")
    good = good.select("capture_id").checkpoint(eager=True)
    stored = {name: store.read_set(LANDING, name) for name in ENTITIES}
    if good.isEmpty():
        return stored
    tables = store.write_set(LANDING, {name: upsert(ENTITIES[name], load.records[name].join(good, "capture_id", "left_semi"), rejected, stored[name])
                                       for name in ENTITIES})
    store.write(REPLAYED, good)
    return tables


def replay_report(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per landing table: its rows before and after, and how many were added and changed."""
    changed = []
    for name, new in after.items():
        entity = ENTITIES[name]
        old, new = (df.drop("id", "first_run_id", "written_by").where(whole_key(entity)) for df in (before[name], new))
        changed.append(row_changes(old, new, entity.landing_key).agg(F.count_if(F.col("change") == "update").alias("rows_changed"))
                       .select(F.lit(name).alias("table_name"), "rows_changed"))
    return (row_counts(before, "rows_before").join(row_counts(after, "rows_after"), "table_name")
            .join(reduce(DataFrame.unionByName, changed), "table_name")
            .select("table_name", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"), "rows_changed", "rows_after"))


def replay_rejected_runs(spark: SparkSession, base: str) -> DataFrame:
    """Load all runs, then recover the good captures of those that were rejected; report what that added and changed."""
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    payloads = read_payloads(spark, base)
    create_landing(spark, store)
    load = run_landing_load(spark, payloads, store)
    return replay_report(load.tables, replay_rejected(payloads, store, load))
