"""Jobs over typed trade rows (the ``ticks`` table).

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns a lazy DataFrame.  Repeated exports of a deal are identical
rows, so candles and ranges need no de-duplication pass: extremes and
first/last-by-deal-number ignore copies, and distinct deal counts are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.moments import format_day, format_moment, moment_ms
from tickloom.functions.numbers import is_finite
from tickloom.operators import candles as C
from tickloom.operators.bursts import bursts
from tickloom.operators.correlation import (
    best_shift,
    lagged_regression,
    pearson_from_moments,
    rank_correlations,
    top_k_per_group,
)
from tickloom.operators.last_known import compare_with_last_known
from tickloom.operators.ordering import prefix_max_before
from tickloom.operators.pair_moments import PAIR_KEYS, pair_moments
from tickloom.operators.trades import filter_session, filter_symbols, priced_trades, with_bucket, with_moment_ms
from tickloom.sources.tables import read_ticks

FIVE_MIN = 300_000
#: Deals that a task counts once by moment.  They take several times the memory that their shuffled size suggests.
TASK_DEALS = 100_000


def _priced(spark: SparkSession, base: str) -> DataFrame:
    return priced_trades(read_ticks(spark, base).select("symbol", "moment", "deal_id", "price"))


def session_candles(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute candles for the half-open 10:00-18:00 session of every day."""
    t = filter_session(_priced(spark, base), "1000", "1800")
    return C.candles(t, FIVE_MIN)


def candles_for_symbol_pattern(spark: SparkSession, base: str, pattern: str = "[A-Z]{2}[HMU]5") -> DataFrame:
    """Session candles only for symbols whose whole code matches ``pattern`` (case-sensitive)."""
    t = filter_symbols(_priced(spark, base), pattern, match="full")
    return C.candles(filter_session(t, "1000", "1800"), FIVE_MIN)


def candles_midnight_grid(spark: SparkSession, base: str, width_ms: int = 420_000) -> DataFrame:
    """All-hours candles on a grid restarting at each midnight, with the epoch-grid bucket beside."""
    c = C.ohlc(with_bucket(_priced(spark, base), width_ms, "midnight"), ["symbol", "bucket_ms"])
    return c.select(
        "symbol",
        format_moment("bucket_ms").alias("moment"),
        "open",
        "high",
        "low",
        "close",
        format_moment(F.col("bucket_ms") - F.pmod("bucket_ms", F.lit(width_ms))).alias("epoch_moment"),
    )


def multi_width_candles(spark: SparkSession, base: str) -> DataFrame:
    """Candles at 1, 5, 15 and 60 minutes over 10:00-18:45 in one aggregation."""
    t = filter_session(_priced(spark, base), "1000", "1845")
    return C.multi_width_candles(t, [60_000, 300_000, 900_000, 3_600_000])


def daily_range(spark: SparkSession, base: str) -> DataFrame:
    """Highest and lowest price and distinct deals per (day, symbol)."""
    return C.daily_range(_priced(spark, base), count_deals=True)


def daily_candles(spark: SparkSession, base: str) -> DataFrame:
    """One candle per (day, symbol) over all hours, open and close by deal number."""
    t = _priced(spark, base)
    c = t.groupBy("day", "symbol").agg(
        F.min_by("price", "deal_id").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "deal_id").alias("close"),
        F.min("ts_ms").alias("_first"),
        F.max("ts_ms").alias("_last"),
    )
    return c.select(
        "day",
        "symbol",
        "open",
        "high",
        "low",
        "close",
        format_moment("_first").alias("first_moment"),
        format_moment("_last").alias("last_moment"),
    )


def candles_by_time_order(spark: SparkSession, base: str) -> DataFrame:
    """Session candles with open/close by (moment, deal id), flagged where deal order disagrees."""
    t = with_bucket(filter_session(_priced(spark, base), "1000", "1800"), FIVE_MIN)
    by_time = F.struct("ts_ms", "deal_id")
    c = t.groupBy("symbol", "bucket_ms").agg(
        F.min_by("price", by_time).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", by_time).alias("close"),
        F.min_by("price", "deal_id").alias("_open_id"),
        F.max_by("price", "deal_id").alias("_close_id"),
    )
    return c.select(
        "symbol",
        format_moment("bucket_ms").alias("moment"),
        "open",
        "high",
        "low",
        "close",
        ((F.col("open") != F.col("_open_id")) | (F.col("close") != F.col("_close_id"))).alias("differs"),
    )


def close_series(spark: SparkSession, base: str, widths_s: tuple[int, ...] = (5, 60, 300, 3600)) -> DataFrame:
    """Last price by deal number per (width, symbol, bucket from midnight), all hours."""
    c = C.close_series(_priced(spark, base), [w * 1000 for w in widths_s])
    return c.select(
        (F.col("width_ms") / 1000).cast("int").alias("width_s"),
        "symbol",
        format_moment("bucket_ms").alias("moment"),
        "close",
        "last_deal_id",
    )


def _closes(spark: SparkSession, base: str, widths_s: list[int], session: tuple[str, str] | None) -> DataFrame:
    t = _priced(spark, base)
    if session is not None:
        t = filter_session(t, *session)
    return C.close_series(t, [w * 1000 for w in widths_s]).drop("last_deal_id")


def candle_correlations_from_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Trades → five-minute session closes → ranked pair correlations, in one plan."""
    moments = pair_moments(_closes(spark, base, [300], ("1000", "1800")), [0])
    corr = pearson_from_moments(moments, ["symbol1", "symbol2"], min_returns=2)
    return rank_correlations(corr, ["symbol1", "symbol2"])


def daily_pair_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pair correlation per trading day from five-minute closes over 10:00-18:45; never across days."""
    moments = pair_moments(_closes(spark, base, [300], ("1000", "1845")), [0], within_day=True)
    corr = pearson_from_moments(moments, ["day", "symbol1", "symbol2"], min_returns=5)
    return corr.select(format_day(F.col("day") * 86_400_000).alias("day"), "symbol1", "symbol2", "corr", "n_returns")


def best_lead_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per pair and width, the signed lag (-5..5) at which returns correlate most strongly."""
    moments = pair_moments(_closes(spark, base, [60, 300], None), list(range(-5, 6)))
    corr = pearson_from_moments(moments, PAIR_KEYS, min_returns=10)
    best = best_shift(corr, ["symbol1", "symbol2", "width_ms"])
    return best.select(
        "symbol1",
        "symbol2",
        (F.col("width_ms") / 1000).cast("int").alias("width_s"),
        "best_shift",
        "best_corr",
        "zero_corr",
    )


def top_pairs_per_width(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten strongest pairs for each width (60, 300 s) and signed shift (-2..2)."""
    moments = pair_moments(_closes(spark, base, [60, 300], None), list(range(-2, 3)))
    corr = pearson_from_moments(moments, PAIR_KEYS, min_returns=20)
    top = top_k_per_group(corr, ["width_ms", "shift"], k, ["symbol1", "symbol2"])
    return top.select(
        (F.col("width_ms") / 1000).cast("int").alias("width_s"),
        "shift",
        F.col("rank").cast("int").alias("rank"),
        "symbol1",
        "symbol2",
        "corr",
    )


def lagged_return_regression(spark: SparkSession, base: str) -> DataFrame:
    """Per pair, fit symbol1's five-minute return on symbol2's previous-bucket return."""
    moments = pair_moments(_closes(spark, base, [300], ("1000", "1800")), [1])
    fit = lagged_regression(moments, PAIR_KEYS, min_returns=20)
    return fit.select("symbol1", "symbol2", "alpha", "beta", "r2", "n")


def approx_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th/50th/95th percentile price per (day, symbol), one value per deal.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    very active instrument is summarised map-side in bounded memory.  Rank
    error is at most ``n / accuracy``; with ``n <= 100`` the result is exact.
    """
    t = _priced(spark, base).select("deal_id", "day", "symbol", "price").distinct()
    q = t.groupBy("day", "symbol").agg(
        F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    return q.select("day", "symbol", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"), "n")


def trade_counts_by_symbol_day(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct deals, priced and zero-price deals and time span per (day, symbol)."""
    t = read_ticks(spark, base).select("symbol", "moment", "deal_id", "price").withColumn("ts_ms", moment_ms("moment"))
    t = t.where(F.col("ts_ms").isNotNull()).withColumn("day", F.substring("moment", 1, 8))
    per_deal = t.groupBy("day", "symbol", "deal_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(is_finite("price").cast("int")).alias("priced"),
        F.max((F.col("price") == 0).cast("int")).alias("zero"),
        F.min("ts_ms").alias("lo"),
        F.max("ts_ms").alias("hi"),
    )
    out = per_deal.groupBy("day", "symbol").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("deals"),
        F.sum(F.coalesce("priced", F.lit(0))).cast("long").alias("priced_deals"),
        F.sum(F.coalesce("zero", F.lit(0))).cast("long").alias("zero_price_deals"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return out.select(
        "day",
        "symbol",
        "rows",
        "deals",
        "priced_deals",
        "zero_price_deals",
        format_moment("lo").alias("first_moment"),
        format_moment("hi").alias("last_moment"),
    )


def distinct_deals(spark: SparkSession, base: str) -> DataFrame:
    """One row per deal number with its stored columns unchanged and the number of copies."""
    # Copies of a deal are identical in every column, so grouping by all of
    # them is an exact de-duplication that stays a hash aggregation.
    t = read_ticks(spark, base)
    cols = ["symbol", "board", "moment", "price", "volume", "open_pos", "direction"]
    return t.groupBy("deal_id", *cols).agg(F.count(F.lit(1)).alias("copies")).select("deal_id", *cols, "copies")


def symbol_code_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Stored symbols with stray white space or lower-case letters, and whether the clean code exists."""
    per_symbol = read_ticks(spark, base).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    canonical = F.translate(
        F.regexp_replace("symbol", r"^\s+|\s+\z", ""),
        "abcdefghijklmnopqrstuvwxyz",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    )
    odd = per_symbol.withColumn("canonical", canonical).where(F.col("canonical") != F.col("symbol"))
    known = per_symbol.select(F.col("symbol").alias("canonical"), F.lit(True).alias("canonical_exists"))
    return odd.join(known, "canonical", "left").select(
        "symbol", "canonical", "rows", F.coalesce("canonical_exists", F.lit(False)).alias("canonical_exists")
    )


def late_deal_report(spark: SparkSession, base: str) -> DataFrame:
    """Per (day, symbol): deals, deals reported later than a lower-numbered deal, and the worst delay."""
    t = read_ticks(spark, base).select("symbol", "moment", "deal_id").withColumn("ts_ms", moment_ms("moment"))
    t = t.where(F.col("ts_ms").isNotNull()).select("deal_id", "symbol", "moment", "ts_ms").distinct()
    t = prefix_max_before(t, ["symbol"], "deal_id", "ts_ms", "prev_max")
    delay = F.col("prev_max") - F.col("ts_ms")
    late = F.col("prev_max").isNotNull() & (delay > 0)
    out = t.withColumn("day", F.substring("moment", 1, 8)).groupBy("day", "symbol").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max(F.when(late, delay)).alias("max_delay_ms"),
    )
    return out


def asynchronous_pair_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of every pair of instruments from all deals, without a common grid.

    Two steps of price overlap if each begins before the other ends.  The sum of products of overlapping returns
    estimates the covariance of instruments that seldom trade at one moment; candles would lose most of their
    moves.  Of two overlapping steps the later one begins while the other is the last known step, so looking up
    last known steps at every beginning finds each overlap once.
    """
    prices = _priced(spark, base).where("price > 0").groupBy("symbol", "ts_ms").agg(F.max_by("price", "deal_id").alias("price"))
    following = F.lead("price").over(Window.partitionBy("symbol", F.floor(F.col("ts_ms") / 86_400_000)).orderBy("ts_ms"))
    steps = prices.select("symbol", F.col("ts_ms").alias("t"), ((following - F.col("price")) / F.col("price")).alias("ret"))
    # The last moment of a day begins no step; NaN marks that none is open.
    steps = steps.withColumn("ret", F.coalesce("ret", F.lit(float("nan"))))

    def overlapping(step: dict, last: dict) -> tuple:
        # Steps that begin together are found from both sides and count from the smaller symbol's.
        begins_later = (last["t"] < step["t"]) | (last["code"] >= step["code"])
        products = step["ret"] * last["ret"]
        return begins_later & ~np.isnan(products), {"products": products, "overlaps": np.ones(len(products))}

    sums = {"products": "sum", "overlaps": "sum"}
    found = compare_with_last_known(steps, overlapping, sums, within_day=True)
    one, other = F.least("symbol", "other_symbol"), F.greatest("symbol", "other_symbol")
    pairs = found.groupBy(one.alias("symbol1"), other.alias("symbol2")).agg(*(F.sum(c).alias(c) for c in sums))
    # A symbol's steps overlap only themselves, which gives its sum of squares.
    own = F.when(F.col("symbol1") == F.col("symbol2"), F.col("products"))
    squares = [F.max(own).over(Window.partitionBy(symbol)) for symbol in ("symbol1", "symbol2")]
    pairs = pairs.withColumns({"q1": squares[0], "q2": squares[1]}).where("symbol1 < symbol2 AND q1 > 0 AND q2 > 0")
    corr = F.col("products") / F.sqrt(F.col("q1") * F.col("q2"))
    corr = F.when(F.abs(corr) < 1e-12, 0.0).otherwise(corr)
    return pairs.select("symbol1", "symbol2", corr.alias("corr"), F.col("overlaps").cast("long").alias("overlaps"))


def last_price_spreads(spark: SparkSession, base: str) -> DataFrame:
    """Daily ratios of every instrument's deal prices to the last known price of each other instrument.

    A price stays known until the instrument's next deal, also over nights; ``mean_age_ms`` tells how old the
    prices compared with were.  Both directions of a pair have their own rows.
    """
    deals = _priced(spark, base).where("price > 0").select("symbol", "ts_ms", "deal_id", "price")
    # Deals at one moment share what is known there.  Distinct deals and their moments need one shuffle, into
    # a number of tasks that grows with the table, so that a task's memory does not.
    tasks = read_ticks(spark, base).count() // TASK_DEALS + 1
    moments = deals.repartition(tasks, "symbol", "ts_ms").distinct().groupBy("symbol", F.col("ts_ms").alias("t")).agg(
        F.count(F.lit(1)).cast("double").alias("deals"),
        F.sum("price").alias("total"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.max_by("price", "deal_id").alias("price"),
    )

    def compared(deal: dict, last: dict) -> tuple:
        ratios = {"total": deal["total"], "low": deal["low"], "high": deal["high"]}
        ratios = {name: price / last["price"] for name, price in ratios.items()}
        return deal["code"] != last["code"], ratios | {"deals": deal["deals"], "age": deal["deals"] * (deal["t"] - last["t"])}

    rules = {"deals": "sum", "total": "sum", "low": "min", "high": "max", "age": "sum"}
    found = compare_with_last_known(moments, compared, rules)
    return found.select(
        format_day(F.col("day") * 86_400_000).alias("day"),
        "symbol",
        "other_symbol",
        F.col("deals").cast("long").alias("deals"),
        (F.col("total") / F.col("deals")).alias("mean_ratio"),
        F.col("low").alias("min_ratio"),
        F.col("high").alias("max_ratio"),
        (F.col("age") / F.col("deals")).alias("mean_age_ms"),
    )


def trading_bursts(spark: SparkSession, base: str, gap_ms: int = 60_000) -> DataFrame:
    """Runs of an instrument's deals that follow each other within a minute, however long they last."""
    deals = read_ticks(spark, base).select("symbol", "moment", "deal_id", "volume").distinct()
    deals = with_moment_ms(deals).where("ts_ms IS NOT NULL")
    deals = deals.select("symbol", "ts_ms", F.lit(1).alias("deals"), F.coalesce("volume", F.lit(0)).alias("volume"))
    return bursts(deals, gap_ms, ["deals", "volume"]).select(
        "symbol", format_moment("first_ms").alias("first_moment"), format_moment("last_ms").alias("last_moment"), "deals", "volume"
    )


def volume_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Deals, volume and turnover by day, board and instrument, with all subtotals and the grand total.

    Columns that a subtotal sums over are null.  Deals are summed once, to the finest rows; subtotals come from those.
    """
    deals = read_ticks(spark, base).select("symbol", "board", "moment", "deal_id", "price", "volume").distinct()
    deals = deals.where(moment_ms("moment").isNotNull()).withColumn("day", F.substring("moment", 1, 8))
    turnover = F.when(is_finite("price") & F.col("volume").isNotNull(), F.col("price") * F.col("volume"))
    finest = deals.groupBy("day", "board", "symbol").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(F.coalesce("volume", F.lit(0))).alias("volume"),
        F.sum(F.coalesce(turnover, F.lit(0.0))).alias("turnover"),
    )
    return finest.cube("day", "board", "symbol").agg(*(F.sum(c).alias(c) for c in ("deals", "volume", "turnover")))
