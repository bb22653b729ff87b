"""Date helpers that do not depend on the session time zone or ANSI setting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MICROS_PER_DAY = 86_400_000_000


def is_valid_day(text: Column) -> Column:
    """True when ``text`` is a real calendar date written as yyyy-MM-dd; never NULL."""
    ok = text.rlike(_DAY_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    return F.coalesce(ok, F.lit(False))


def day_prefix(text: Column) -> Column:
    """The first ten characters of an ISO-8601 text: its local calendar day, no zone conversion."""
    return F.substring(text, 1, 10)


def strict_date(text: Column, what: str) -> Column:
    """Cast yyyy-MM-dd text to DATE; any other text fails the query."""
    return F.when(is_valid_day(text), F.to_date(text, "yyyy-MM-dd")).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what} date: "), F.coalesce(text, F.lit("NULL"))))
    )


def checked_day_text(text: Column, what: str) -> Column:
    """Keep yyyy-MM-dd text as it is; any other text fails the query."""
    return F.when(is_valid_day(text), text).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what} date: "), F.coalesce(text, F.lit("NULL"))))
    )


def month_start(day: Column) -> Column:
    """First day of the month as a DATE (``trunc`` keeps the DATE type)."""
    return F.trunc(day, "month")


def in_years(day: Column, years: Sequence[int]) -> Column:
    """``year(day) IN years`` written as date ranges, which a Parquet scan can push down."""
    ys = sorted(set(years))
    spans: list[tuple[int, int]] = []
    for y in ys:
        if spans and spans[-1][1] == y - 1:
            spans[-1] = (spans[-1][0], y)
        else:
            spans.append((y, y))
    cond = None
    for lo, hi in spans:
        part = (day >= F.lit(f"{lo:04d}-01-01").cast("date")) & (day < F.lit(f"{hi + 1:04d}-01-01").cast("date"))
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, as a timestamp."""
    hour_micros = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_micros) * hour_micros)


def latest_instant(df: DataFrame, ts: str) -> Column | None:
    """The largest value of timestamp column ``ts`` as a literal; None when there is none.

    It travels as epoch microseconds, so it is exact whatever the driver's
    local time zone (a Python datetime would be ambiguous in a DST fall-back hour).
    """
    micros = df.agg(F.max(F.unix_micros(F.col(ts)))).first()[0]
    return None if micros is None else F.timestamp_micros(F.lit(micros))
