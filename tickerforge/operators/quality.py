"""Data-quality checks on stored tables: not-null and unique counts.

Each table is scanned once for all its not-null columns (one aggregate with a
``count_if`` per column); a unique check is a grouped count with partial
aggregation.  The report is a small DataFrame of
``(model, column_name, test, failures, passed)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """Raised when at least one check of the suite fails."""


def not_null_report(tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[str]]) -> DataFrame:
    parts = []
    for model, cols in checks.items():
        df = tables[model]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], list(cols), "column_name", "failures")
        parts.append(long.select(F.lit(model).alias("model"), "column_name",
                                 F.col("failures").cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def unique_report(tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[str]]) -> DataFrame:
    parts = []
    for model, cols in checks.items():
        for c in cols:
            repeated = (tables[model].where(F.col(c).isNotNull()).groupBy(c).count()
                        .where(F.col("count") > 1))
            parts.append(repeated.agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                                 F.col("failures").cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def suite_report(not_null: DataFrame, unique: DataFrame) -> DataFrame:
    return (not_null.withColumn("test", F.lit("not_null"))
            .unionByName(unique.withColumn("test", F.lit("unique")))
            .select("model", "column_name", "test", "failures", "passed"))


def raise_on_failures(spark: SparkSession, report: DataFrame) -> None:
    """Fail the run when any check failed.  The report has one row per check (a fixed, small count)."""
    failed = report.where(~F.col("passed")).select("model", "column_name", "test", "failures").collect()
    if failed:
        desc = ", ".join(f"{r.test}({r.model}.{r.column_name})={r.failures}" for r in failed)
        raise DataQualityError(f"{len(failed)} data checks failed: {desc}")
