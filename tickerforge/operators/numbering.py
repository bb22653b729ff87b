"""Dense row numbers in a given order, computed in parallel.

``row_number`` over an unpartitioned window sends every row to one task.
Here rows are range-partitioned on the ordering columns (the partitioner
samples the composite key, so even one hot leading value is split across
partitions) and sorted inside each partition.  The placement is
checkpointed so that both passes see the same rows in the same places, and
each partition's row count is collected, which is one number per partition.
A row's number is the count of all earlier partitions plus its position
inside its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.sources.store import storage_root

_PID = "__pid"
_MID = "__mid"
_LOCAL_BITS = 33


def dense_numbers(spark: SparkSession, df: DataFrame, order_by: Sequence[str], name: str = "row_number",
                  start: int = 1, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: start, start + 1, ... following ``order_by`` (ties in any order)."""
    storage_root(spark)
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    placed = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = sorted((r[_PID], r["n"]) for r in placed.groupBy(_PID).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets, T.StructType([T.StructField(_PID, T.IntegerType()),
                                                             T.StructField("__offset", T.LongType())]))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), _LOCAL_BITS)
    return (placed.join(F.broadcast(offset_df), _PID)
            .withColumn(name, F.col("__offset") + local)
            .drop(_PID, _MID, "__offset"))
