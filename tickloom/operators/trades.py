"""Trade typing, filters and bucket assignment.

Every function is ``DataFrame -> DataFrame`` and chains with ``df.transform``.
Time columns added here are longs (zone-free epoch milliseconds), so bucket
arithmetic never goes through a session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.moments import (
    DAY_MS,
    day_start_text,
    floor_from_midnight,
    floor_to,
    hhmm_to_ms,
    moment_ms,
)
from tickloom.functions.numbers import is_finite


def with_moment_ms(df: DataFrame, moment: str = "moment") -> DataFrame:
    """Add ``ts_ms`` and ``ms_of_day`` parsed from a 17-digit moment (null when invalid).

    The moment is parsed behind a one-element generator: filters on ``ts_ms``
    or ``ms_of_day`` cannot be pushed below it, so each row is parsed once
    instead of once per predicate.
    """
    return df.withColumn("ts_ms", F.explode(F.array(moment_ms(moment)))).withColumn(
        "ms_of_day", F.pmod("ts_ms", F.lit(DAY_MS))
    )


def priced_trades(ticks: DataFrame) -> DataFrame:
    """Typed trade rows with a valid calendar moment and a finite price.

    Adds ``ts_ms``, ``ms_of_day`` and ``day`` (the moment's first 8 digits).
    Repeated exports of one deal are left in place: every aggregate built on
    this keeps them harmless (extremes, first/last by deal number, distinct
    counts), which saves a de-duplication shuffle.
    """
    return (
        ticks.where(F.col("moment").isNotNull() & F.col("price").isNotNull() & is_finite("price"))
        .transform(with_moment_ms)
        .where(F.col("ts_ms").isNotNull())
        .withColumn("day", F.substring("moment", 1, 8))
    )


def filter_days(
    df: DataFrame,
    date_from: str | int | None = None,
    date_to: str | int | None = None,
    inclusive_end: bool = False,
    moment: str = "moment",
) -> DataFrame:
    """Keep a range of trading days compared on the moment text.

    ``[from, to)`` by default, ``[from, to]`` with ``inclusive_end``.  The
    comparison is a plain string range on the moment column, which reaches the
    Parquet scan as a pushed filter (valid 17-digit moments sort as time does).
    """
    lo, hi = day_start_text(date_from), day_start_text(date_to)
    c = F.col(moment)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & ((c < F.lit(hi + ":")) if inclusive_end else (c < F.lit(hi)))
    return df.where(cond)


def filter_session(
    df: DataFrame, time_from: str | int | None = "1000", time_to: str | int | None = "1800", col: str = "ms_of_day"
) -> DataFrame:
    """Keep rows with ``from <= time of day < to`` on every day (no wrap over midnight)."""
    lo, hi = hhmm_to_ms(time_from), hhmm_to_ms(time_to)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) < hi)
    return df.where(cond)


def session_bounds_aligned(
    time_from: str | int | None, time_to: str | int | None, width_ms: int, rule: str
) -> tuple[int, int]:
    """Inclusive millisecond-of-day bounds of a session snapped to a candle grid.

    ``rule='ceil'`` snaps both ends inward: start rounded up to the grid, end =
    rounded-up end minus one width.  ``rule='floor'`` floors both ends, so a
    deal exactly at the end opens a bucket of its own.  An open end keeps the
    whole rest of the day.
    """
    lo, hi = hhmm_to_ms(time_from) or 0, hhmm_to_ms(time_to)
    if width_ms <= 0:
        raise ValueError("candle width must be positive")
    if rule == "ceil":
        start, end = -(-lo // width_ms) * width_ms, None if hi is None else -(-hi // width_ms) * width_ms - width_ms
    elif rule == "floor":
        start, end = lo // width_ms * width_ms, None if hi is None else hi // width_ms * width_ms
    else:
        raise ValueError(f"unknown session rule {rule!r}")
    return start, DAY_MS if end is None else end


def filter_session_aligned(
    df: DataFrame,
    time_from: str | int | None,
    time_to: str | int | None,
    width_ms: int,
    rule: str,
    col: str = "ms_of_day",
) -> DataFrame:
    """Keep rows whose millisecond of day lies in the snapped session, both ends inclusive."""
    lo, hi = session_bounds_aligned(time_from, time_to, width_ms, rule)
    return df.where(F.col(col).between(lo, hi))


def filter_symbols(df: DataFrame, pattern: str | None, match: str = "full", col: str = "symbol") -> DataFrame:
    """Keep symbols matching a Java regex, either the whole symbol or its beginning.

    ``rlike`` searches anywhere, so the pattern is anchored explicitly.
    """
    if pattern is None:
        return df
    if match == "full":
        rx = rf"\A(?:{pattern})\z"
    elif match == "prefix":
        rx = rf"\A(?:{pattern})"
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return df.where(F.col(col).rlike(rx))


def with_bucket(
    df: DataFrame, width_ms: int, origin: str = "midnight", ts: str = "ts_ms", out: str = "bucket_ms"
) -> DataFrame:
    """Start of each row's tumbling bucket, on a grid from the epoch or from each midnight."""
    if width_ms <= 0:
        raise ValueError("bucket width must be positive")
    if origin == "midnight":
        return df.withColumn(out, floor_from_midnight(ts, width_ms))
    if origin == "epoch":
        return df.withColumn(out, floor_to(ts, width_ms))
    raise ValueError(f"unknown grid origin {origin!r}")


def with_buckets(
    df: DataFrame, widths_ms: list[int], origin: str = "midnight", ts: str = "ts_ms"
) -> DataFrame:
    """One row per (input row, width): adds ``width_ms`` and ``bucket_ms``.

    Several widths become one column of a single plan, so the number of
    shuffles does not grow with the number of widths.
    """
    widths = sorted(set(int(w) for w in widths_ms))
    if not widths or widths[0] <= 0:
        raise ValueError("bucket widths must be positive")
    w = F.col("width_ms")
    if origin == "midnight":
        bucket = F.col(ts) - F.pmod(F.pmod(F.col(ts), F.lit(DAY_MS)), w)
    else:
        bucket = F.col(ts) - F.pmod(F.col(ts), w)
    return df.withColumn("width_ms", F.explode(F.array(*[F.lit(x).cast("long") for x in widths]))).withColumn(
        "bucket_ms", bucket
    )
