"""Date windows and backfill ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(day) -> Column:
    """Zone-less timestamp literal for 00:00:00 of ``day``.

    Built from text, so neither the session time zone nor the Python process's zone can shift it.
    """
    return F.lit(f"{as_date(day).isoformat()} 00:00:00").cast("timestamp_ntz")


def in_days(ts: Column, start, end) -> Column:
    """``ts`` falls on a day from ``start`` to ``end``, both inclusive.

    Written as bare-column bounds so Parquet can use them for row-group pruning.
    """
    return (ts >= midnight(start)) & (ts < midnight(as_date(end) + dt.timedelta(days=1)))


def yesterday_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


def backfill_ranges(start, end, n: int = 6) -> list[tuple[int, dt.date, dt.date]]:
    """Cut ``start..end`` into ``n`` inclusive ranges of ``(end - start).days // n`` days.

    Range 1 is ``[start, start + step]``; each later range starts the day after the previous one
    ends; range ``k < n`` ends at ``start + k * step`` and range ``n`` ends at ``end``.
    """
    start, end = as_date(start), as_date(end)
    days = (end - start).days
    if n < 1 or days < n:
        raise ValueError("a backfill needs at least one day per range")
    step = days // n
    out, lo = [], start
    for k in range(1, n + 1):
        hi = end if k == n else start + dt.timedelta(days=k * step)
        out.append((k, lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


def range_number(ts: Column, start, end, n: int = 6) -> Column:
    """Backfill range (1..n) of a timestamp, NULL outside ``start..end``."""
    start, end = as_date(start), as_date(end)
    step = (end - start).days // n
    d = F.datediff(F.to_date(ts), F.lit(start))
    k = F.greatest(F.lit(1), F.least(F.lit(n), F.ceil(d / F.lit(step)).cast("int")))
    return F.when((d >= 0) & (d <= (end - start).days), k)


def ranges_frame(spark: SparkSession, start, end, n: int = 6) -> DataFrame:
    rows = backfill_ranges(start, end, n)
    return spark.createDataFrame(rows, "range_no int, range_start date, range_end date")
