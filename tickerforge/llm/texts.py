"""Shared plumbing of the text jobs: reading documents, bounded slices inside tasks, stored results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickerforge.sources.store import fresh_folder

#: Text that a task turns into Python or numpy objects at a time.
SLICE_BYTES = 1 << 20


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """Ids and whole texts of the documents table."""
    return spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0)
        ends = np.concatenate([[0], np.cumsum(sizes.to_numpy(), dtype=np.int64)])
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(docs: DataFrame, work: Callable[[pa.Array], dict[str, pa.Array]], schema: str,
              size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``work`` to the texts of each slice; its columns follow doc_id. ``schema`` lists them."""
    def run(batches):
        for part in slices(batches, size):
            made = work(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *made.values()], ["doc_id", *made])
        pa.default_memory_pool().release_unused()  # Spark keeps the worker for later tasks

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


def in_sample(value: Column, part: float) -> Column:
    """Whether a row is in a sample of ``part`` of all rows, by a hash of ``value``; ``part`` may be as small as 1e-12."""
    million, hashed = F.lit(1_000_000), F.xxhash64(value)
    return F.pmod(hashed, million) * million + F.pmod(F.shiftright(hashed, 20), million) < F.lit(int(part * 10 ** 12))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
