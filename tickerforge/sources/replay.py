"""Replay a stored table as a sequence of files for a file stream.

Backfills and recovery drills feed a table to a streaming job as if it had
arrived over time.  The rows are cut into contiguous slices in their stored
order and each slice is written by its own job, so file modification times
follow the slice order that the file source uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEQ = "__replay_seq"


def slice_in_order(df: DataFrame, parts: int) -> list[DataFrame]:
    """``parts`` contiguous slices of ``df`` in its stored order (partition, then row).

    A slice lies in few partitions of ``df``; its rows are dealt out anew, so that all tasks share in writing and reading it.
    """
    seq = df.withColumn(_SEQ, F.monotonically_increasing_id())
    bounds = seq.approxQuantile(_SEQ, [i / parts for i in range(1, parts)], 0.001)
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(_SEQ) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(_SEQ) <= F.lit(hi))
        out.append(seq.where(cond).repartition(_SEQ).drop(_SEQ))
    return out


def write_slice(df: DataFrame, folder: str, index: int) -> str:
    """Write one slice as its own sub-folder; returns its path."""
    path = f"{folder.rstrip('/')}/slice-{index:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def slices_glob(folder: str) -> str:
    """The path pattern a file stream reads the slices through."""
    return f"{folder.rstrip('/')}/slice-*/*.parquet"
