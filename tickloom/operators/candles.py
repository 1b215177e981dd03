"""OHLC candles, daily ranges and close series.

All of these are single hash aggregations: Spark computes partial aggregates
before the shuffle (including ``min_by``/``max_by``), so a bucket of a very
active instrument is reduced map-side and only one row per key and map task
crosses the network.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.moments import format_moment
from tickloom.operators.trades import with_bucket, with_buckets


def _order_key(order: str, break_ties: bool) -> Column:
    # A struct key orders equal deal numbers by (deal id, time, price); it turns
    # the hash aggregate into a sort aggregate, so it is only used when the
    # input can hold different rows under one deal number.
    if break_ties:
        return F.struct(F.col(order), F.col("ts_ms"), F.col("price"))
    return F.col(order)


def ohlc(
    df: DataFrame,
    keys: list[str],
    price: str = "price",
    order: str = "deal_id",
    break_ties: bool = False,
    count_deals: bool = False,
) -> DataFrame:
    """Open, high, low and close per group.

    Open and close are the prices of the lowest and highest ``order`` value
    (the deal number), not of the earliest and latest time.  ``count_deals``
    adds ``deals`` = distinct deal numbers, which makes repeated exports count
    once.
    """
    k = _order_key(order, break_ties)
    aggs = [
        F.min_by(price, k).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, k).alias("close"),
    ]
    if count_deals:
        aggs.append(F.count_distinct(order).alias("deals"))
    return df.groupBy(*keys).agg(*aggs)


def candles(
    trades: DataFrame,
    width_ms: int = 300_000,
    origin: str = "midnight",
    break_ties: bool = False,
    count_deals: bool = False,
) -> DataFrame:
    """Candles of typed trades: ``symbol, moment, open, high, low, close[, deals]``.

    ``trades`` needs ``symbol``, ``ts_ms``, ``deal_id`` and ``price``; filter it
    first (session, days, symbols).  ``moment`` is the bucket start as text.
    """
    c = ohlc(
        with_bucket(trades, width_ms, origin),
        ["symbol", "bucket_ms"],
        break_ties=break_ties,
        count_deals=count_deals,
    )
    cols = ["symbol", format_moment("bucket_ms").alias("moment"), "open", "high", "low", "close"]
    if count_deals:
        cols.append("deals")
    return c.select(*cols)


def multi_width_candles(trades: DataFrame, widths_ms: list[int], count_deals: bool = True) -> DataFrame:
    """Candles at several widths, keyed by ``width_ms``, rolled up from one pass over the trades.

    The trades are reduced once, to candles of the widest bucket that all
    widths are multiples of; only those are copied per width.  A deal number
    must not occur in two buckets, or it counts in each.
    """
    fine = with_bucket(trades, gcd(*widths_ms), out="ts_ms").groupBy("symbol", "ts_ms").agg(
        F.min("deal_id").alias("_first"),
        F.max("deal_id").alias("_last"),
        F.min_by("price", "deal_id").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "deal_id").alias("close"),
        *([F.count_distinct("deal_id").alias("deals")] if count_deals else []),
    )
    c = with_buckets(fine, widths_ms).groupBy("width_ms", "symbol", "bucket_ms").agg(
        F.min_by("open", "_first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_last").alias("close"),
        *([F.sum("deals").alias("deals")] if count_deals else []),
    )
    cols = ["width_ms", "symbol", format_moment("bucket_ms").alias("moment"), "open", "high", "low", "close"]
    if count_deals:
        cols.append("deals")
    return c.select(*cols)


def daily_range(trades: DataFrame, count_deals: bool = False) -> DataFrame:
    """Highest and lowest price per (day, symbol)."""
    aggs = [F.max("price").alias("max_price"), F.min("price").alias("min_price")]
    if count_deals:
        aggs.append(F.count_distinct("deal_id").alias("deals"))
    return trades.groupBy("day", "symbol").agg(*aggs)


def close_series(
    trades: DataFrame, widths_ms: list[int], origin: str = "midnight", break_ties: bool = False
) -> DataFrame:
    """Last price by deal number per (width, symbol, bucket), for several widths at once.

    Returns ``width_ms, symbol, bucket_ms, close, last_deal_id``.
    """
    k = _order_key("deal_id", break_ties)
    return (
        with_buckets(trades, widths_ms, origin)
        .groupBy("width_ms", "symbol", "bucket_ms")
        .agg(F.max_by("price", k).alias("close"), F.max("deal_id").alias("last_deal_id"))
    )
