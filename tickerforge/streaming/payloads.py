"""Streaming ingest of provider captures into the landing tables, run by run.

Captures of one run can be split across micro-batches, and a run must be
loaded whole (all or nothing).  Arriving captures are buffered in a stored
pending table; a run is complete once a capture of a run that started after
its last capture has arrived (runs are hourly and their captures seconds
apart).  Complete runs are loaded with the batch landing load, in run order,
on top of the stored landing tables.  Draining the files that have arrived so
far leaves the newest run pending, since more of it may come.  Only a caller
that knows the input to be finished has the pending runs loaded too.

Every write carries the mark of its micro-batch, so a replayed batch finds its
work in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.plans.landing import LANDING, create_landing, landing_columns, run_landing_load
from tickerforge.sources.store import TableStore, batch_mark, fresh_folder
from tickerforge.sources.tables import PAYLOAD_SCHEMA, read_stream, table_path
from tickerforge.specs import PRICE_DATA

PENDING = "pending_captures"
ARRIVED = "arrived_captures"


def complete_runs(pending: DataFrame, finished: bool = False) -> DataFrame:
    """Run ids of pending runs that are complete (a DataFrame, one row per run).

    The cutoff is one scalar, the start of the newest pending run; the run
    set itself never leaves the cluster.
    """
    runs = pending.groupBy("run_id").agg(F.min(F.unix_micros("captured_at")).alias("start"),
                                         F.max(F.unix_micros("captured_at")).alias("end"))
    if finished:
        return runs.select("run_id")
    latest_start = runs.agg(F.max("start")).first()[0]
    if latest_start is None:
        return runs.select("run_id").where(F.lit(False))
    return runs.where(F.col("end") < F.lit(latest_start)).select("run_id")


class PayloadIngest:
    """``foreachBatch`` handler: buffer captures, load the runs that became complete."""

    def __init__(self, spark: SparkSession, store: TableStore, stream: str = ""):
        self.spark = spark
        self.store = store
        self.stream = stream

    def step(self, arrived: DataFrame | None, mark: str | None, finished: bool = False) -> None:
        store = self.store
        prev = store.read_or_empty(PENDING, PAYLOAD_SCHEMA)
        combined = prev if arrived is None else prev.unionByName(arrived.select(*PAYLOAD_SCHEMA.fieldNames()))
        combined = store.write(ARRIVED, combined, mark)
        ready = complete_runs(combined, finished)
        if not ready.isEmpty():
            run_landing_load(self.spark, combined.join(ready, "run_id", "left_semi"), store, mark)
            combined = combined.join(ready, "run_id", "left_anti")
        store.write(PENDING, combined, mark)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.step(batch, batch_mark(self.stream, batch_id))


def ingest_payloads(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                    max_files_per_trigger: int | None = 1, finished: bool = False) -> dict[str, DataFrame]:
    """Drain the capture stream into the landing tables.  With ``finished`` no more captures will come, and the runs
    left pending are loaded as well.  Each batch that completes runs rewrites the landing tables; with
    ``max_files_per_trigger`` None all files that have arrived form one batch."""
    create_landing(spark, store)
    handler = PayloadIngest(spark, store, checkpoint)
    stream = read_stream(spark, source, PAYLOAD_SCHEMA, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if finished:
        handler.step(None, None, finished=True)
    return {name: store.read_set(LANDING, name) for name in ("basic_info", "price_data", "fundamentals", "holders",
                                                             "upgrades_downgrades")}


def payload_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Landing prices after streaming every capture in, run by run."""
    work = fresh_folder(spark, "stream-payloads")
    store = TableStore(spark, work)
    tables = ingest_payloads(spark, table_path(base, "provider_payloads"), store, f"{work}/_checkpoint",
                             max_files_per_trigger=None, finished=True)
    return landing_columns(PRICE_DATA, tables[PRICE_DATA.name])
