"""As-of join: attach to each row the latest reference row of the same key at or before its time.

Spark has no as-of join operator, so it is composed from equi-joins and a
window.  The window runs only over the distinct (key, probe time) pairs
interleaved with the reference rows, per key in time order (reference
first on equal times); each pair takes the last reference payload seen so
far with ``last(..., ignorenulls)``.  The resulting one-row-per-pair
mapping is then equi-joined back to the probe rows on (key, time), so a
key with a huge number of probe rows never sits in one window task: its
rows meet a small mapping in an ordinary join, which adaptive execution can
split (skew join) or broadcast once it has measured the mapping.  No row is
paired with more than one reference row, so nothing grows quadratically.

As in SQL, a NULL key or time matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SIDE = "__side"
_REF = "__ref"
_T = "__t"


def asof_join(probe: DataFrame, ref: DataFrame, keys: Sequence[str], probe_time: str, ref_time: str,
              ref_cols: Sequence[str], prefix: str = "") -> DataFrame:
    """``probe`` plus ``ref_cols`` (renamed with ``prefix``) of the latest ``ref`` row with
    ``ref_time <= probe_time`` and equal ``keys``; NULLs when there is none."""
    keys = list(keys)
    payload = F.struct(*[F.col(c) for c in ref_cols])
    probe_cols = [c for c in probe.columns if c not in keys]
    ref_type = ref.select(payload.alias(_REF)).schema[_REF].dataType
    not_null = [F.col(k).isNotNull() for k in keys]
    times = (probe.select(*keys, F.col(probe_time).alias(_T))
             .where(F.col(_T).isNotNull()).distinct()
             .select(*keys, _T, F.lit(1).alias(_SIDE), F.lit(None).cast(ref_type).alias(_REF)))
    r = ref.select(*keys, F.col(ref_time).alias(_T), F.lit(0).alias(_SIDE), payload.alias(_REF))
    for c in not_null:
        times, r = times.where(c), r.where(c)
    r = r.where(F.col(_T).isNotNull())
    w = (Window.partitionBy(*keys).orderBy(F.col(_T).asc(), F.col(_SIDE).asc())
         .rowsBetween(Window.unboundedPreceding, 0))
    mkeys = [f"__k{i}" for i in range(len(keys))]
    mapping = (times.unionByName(r)
               .select(*keys, _T, _SIDE, F.last(_REF, ignorenulls=True).over(w).alias("__found"))
               .where(F.col(_SIDE) == 1)
               .select(*[F.col(k).alias(m) for k, m in zip(keys, mkeys)], _T, "__found"))
    cond = [F.col(k) == F.col(m) for k, m in zip(keys, mkeys)] + [F.col(probe_time) == F.col(_T)]
    out = probe.join(mapping, cond, "left")
    return out.select(*keys, *probe_cols, *[F.col(f"__found.{c}").alias(prefix + c) for c in ref_cols])
