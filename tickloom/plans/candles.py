"""Jobs over candle files (the ``candle_bars`` table).

Candle files repeat some lines exactly; every job here counts a
(symbol, moment) candle once.  The correlation jobs shuffle the candles once,
by moment: de-duplication and the self-join on the moment both reuse that
partitioning, so the pair join costs a single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.moments import DAY_MS, format_day, format_moment, moment_ms
from tickloom.operators.correlation import pearson_from_moments
from tickloom.operators.graph import connected_components, strongest_forest
from tickloom.operators.pair_moments import PAIR_KEYS, blocks_for, daily_pair_moments, merge_days, pair_moments, pair_steps
from tickloom.operators.pairs import align_pairs, decode_pairs, encode_symbols, symbol_codes
from tickloom.operators.trades import filter_days, filter_session, with_buckets, with_moment_ms
from tickloom.session import run_folder
from tickloom.sources.candle_files import require_closes, validated_candles
from tickloom.sources.tables import read_candle_bars
from tickloom.sources.writers import write_report

SESSION_BUCKETS_5S = 5760  # five-second buckets in 10:00-18:00


def load_candle_files(spark: SparkSession, base: str) -> DataFrame:
    """Typed candles, one per (symbol, moment); the job fails on a missing close, bad moment or conflict."""
    return validated_candles(read_candle_bars(spark, base))


def _timed(bars: DataFrame) -> DataFrame:
    return with_moment_ms(bars).withColumnRenamed("ts_ms", "t")


def candle_closes(
    spark: SparkSession, base: str, session: tuple[str, str] | None = ("1000", "1800")
) -> DataFrame:
    """``symbol, t, close`` once per (symbol, moment), shuffled by moment for the pair join."""
    b = _timed(read_candle_bars(spark, base).select("symbol", "moment", "close")).where(F.col("t").isNotNull())
    if session is not None:
        b = filter_session(b, *session)
    return b.repartition("t").dropDuplicates(["t", "symbol"]).select("symbol", "t", "close")


def _coded_pairs(spark: SparkSession, base: str, session: tuple[str, str] | None = ("1000", "1800")):
    closes = candle_closes(spark, base, session)
    codes = symbol_codes(closes)
    return align_pairs(encode_symbols(closes, codes), t="t"), codes


def aligned_close_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every pair's closes side by side at each session moment both traded."""
    a, codes = _coded_pairs(spark, base)
    a = a.select("symbol1", "symbol2", format_moment("t").alias("moment"), "close1", "close2")
    return decode_pairs(a, codes)


def pair_return_series(spark: SparkSession, base: str) -> DataFrame:
    """Per pair, simple returns between consecutive shared session moments (null after a zero close)."""
    steps = pair_steps(candle_closes(spark, base), blocks=blocks_for(read_candle_bars(spark, base)))
    before = [F.col("before1"), F.col("before2")]
    usable = F.lit(True)
    for close in before:
        usable = usable & (close != 0) & ~F.isnan(close)
    returns = [F.when(usable & ~F.isnan(c), (F.col(c) - b) / b) for c, b in zip(("close1", "close2"), before, strict=True)]
    return steps.select(
        "symbol1",
        "symbol2",
        format_moment("t").alias("moment"),
        format_moment("before_t").alias("prev_moment"),
        *(r.alias(f"ret{leg}") for leg, r in enumerate(returns, 1)),
    )


def pair_shared_buckets(spark: SparkSession, base: str) -> DataFrame:
    """How many moments (all hours) each pair shares, and the first and last of them."""
    a, codes = _coded_pairs(spark, base, session=None)
    g = a.groupBy("symbol1", "symbol2").agg(
        F.count(F.lit(1)).alias("shared"), F.min("t").alias("_lo"), F.max("t").alias("_hi")
    )
    g = g.select(
        "symbol1",
        "symbol2",
        "shared",
        format_moment("_lo").alias("first_moment"),
        format_moment("_hi").alias("last_moment"),
    )
    return decode_pairs(g, codes)


def _shared_moment_correlations(closes: DataFrame, min_returns: int, blocks: int) -> DataFrame:
    """``symbol1, symbol2, corr, n_returns`` from ``symbol, t, close``; unshifted, so the width does not matter."""
    moments = pair_moments(closes.withColumn("width_ms", F.lit(1)), [0], t="t", blocks=blocks)
    return pearson_from_moments(moments, ["symbol1", "symbol2"], min_returns)


def _candle_correlations(spark: SparkSession, base: str, min_returns: int) -> DataFrame:
    return _shared_moment_correlations(candle_closes(spark, base), min_returns, blocks_for(read_candle_bars(spark, base)))


def correlations_from_candles(
    bars: DataFrame,
    date_from: str | None = None,
    date_to: str | None = None,
    time_from: str | None = "1000",
    time_to: str | None = "1800",
    min_returns: int = 2,
) -> DataFrame:
    """Pair return correlations over candle rows with the correlation job's parameters.

    Candles are validated first (the job fails on a missing close), then kept
    for days ``[from, to)`` and candle starts ``[from, to)`` within each day.
    Output: ``symbol1, symbol2, corr, n_returns``.
    """
    # Filters on the moment move below the validation, so closes are checked on all rows first.
    require_closes(bars)
    closes = filter_days(validated_candles(bars), date_from, date_to).select(
        "symbol", moment_ms("moment").alias("t"), "close", "ms_of_day"
    )
    closes = filter_session(closes, time_from, time_to).select("symbol", "t", "close")
    return _shared_moment_correlations(closes, min_returns, blocks_for(bars))


def correlation_report_line():
    """``symbol1,symbol2<TAB>corr`` report lines."""
    return F.concat(F.col("symbol1"), F.lit(","), F.col("symbol2"), F.lit("\t"), F.col("corr").cast("string"))


def pair_correlations(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Whole job: validated candles → pair returns over shared session moments → ranked report.

    Fails on a candle with a missing close.  Writes one report of lines
    ``symbol1,symbol2<TAB>corr`` ordered by absolute coefficient, descending,
    in part files whose name order is rank order.  ``params`` are the day and
    time bounds of :func:`correlations_from_candles`.
    """
    out = output or run_folder(spark, "pair_correlations")
    corr = correlations_from_candles(read_candle_bars(spark, base), **params).select("symbol1", "symbol2", "corr")
    return write_report(corr, out, correlation_report_line(), [F.abs("corr").desc(), "symbol1", "symbol2"])


def pair_correlations_for_date_range(
    spark: SparkSession, base: str, date_from: str = "20250310", date_to: str = "20250324", output: str | None = None
) -> DataFrame:
    """:func:`pair_correlations` over the 10:00-18:00 candles of the days ``[date_from, date_to)``.

    Returns link only candles inside the range.  A missing close fails the job
    wherever it is.
    """
    return pair_correlations(spark, base, output, date_from=date_from, date_to=date_to)


def lagged_correlations_from_candles(spark: SparkSession, base: str) -> DataFrame:
    """Lead-lag grid over candle closes re-bucketed to 1 and 5 minutes (10:00-18:45), shifts -3..3."""
    b = _timed(read_candle_bars(spark, base).select("symbol", "moment", "close")).where(F.col("t").isNotNull())
    b = filter_session(b, "1000", "1845")
    closes = (
        with_buckets(b, [60_000, 300_000], ts="t")
        .groupBy("width_ms", "symbol", "bucket_ms")
        .agg(F.max_by("close", "t").alias("close"))
    )
    corr = pearson_from_moments(pair_moments(closes, list(range(-3, 4)), blocks=blocks_for(b)), PAIR_KEYS, min_returns=2)
    return corr.select(
        "symbol1",
        "symbol2",
        (F.col("width_ms") / 1000).cast("int").alias("width_s"),
        "shift",
        "corr",
        "n_returns",
    )


def correlation_clusters(spark: SparkSession, base: str, threshold: float = 0.6, min_steps: int = 20) -> DataFrame:
    """Instruments grouped into connected components of the strong-correlation graph.

    An edge joins a pair with at least ``min_steps`` returns and
    ``|corr| >= threshold``.  Output: ``symbol, cluster, size`` where the
    cluster is named by its smallest symbol.
    """
    corr = _candle_correlations(spark, base, min_steps)
    edges = corr.where(F.abs("corr") >= threshold).select(F.col("symbol1").alias("src"), F.col("symbol2").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("symbol"), F.col("label").alias("cluster"), "size")


def correlation_spanning_tree(spark: SparkSession, base: str, min_steps: int = 20) -> DataFrame:
    """The strongest correlations that still connect all instruments, the usual map of a market's structure.

    Links are pairs with at least ``min_steps`` returns, the largest ``|corr|`` (to 9 decimals) first, ties by symbol.
    Output: ``symbol1, symbol2, corr``, one link fewer than instruments in every connected group.
    """
    links = _candle_correlations(spark, base, min_steps).withColumn("weakness", -F.round(F.abs("corr"), 9))
    tree = strongest_forest(links, ["weakness", "symbol1", "symbol2"], "symbol1", "symbol2")
    return tree.select("symbol1", "symbol2", "corr")


def rolling_pair_correlations(spark: SparkSession, base: str, days: int = 5, min_returns: int = 2) -> DataFrame:
    """Return correlation of every pair over each window of ``days`` trading days, named by its last day.

    Each day's moments are computed once and merged into every window that holds the day, with the steps between the
    window's days; no return reaches back before the window.
    """
    closes = candle_closes(spark, base)
    blocks = blocks_for(read_candle_bars(spark, base))
    daily = daily_pair_moments(closes.withColumn("width_ms", F.lit(1)), [0], t="t", blocks=blocks)
    # One row per trading day, with the last days of the windows that hold it.
    in_order = Window.orderBy("day")
    trading = closes.select(F.floor(F.col("t") / DAY_MS).alias("day")).distinct()
    trading = trading.withColumn("number", F.row_number().over(in_order))
    ends = F.collect_list(F.struct("number", "day")).over(in_order.rowsBetween(0, days - 1))
    windows = trading.withColumn("ends", ends).select("day", F.explode("ends").alias("end")).where(F.col("end.number") >= days)
    daily = daily.join(windows.select("day", F.col("end.day").alias("last_day")), "day")
    keys = ["last_day", "symbol1", "symbol2"]
    corr = pearson_from_moments(merge_days(daily, keys), keys, min_returns)
    return corr.select(format_day(F.col("last_day") * DAY_MS).alias("day"), "symbol1", "symbol2", "corr", "n_returns")


def candle_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per (day, symbol): session candles, share of the 5760 five-second buckets, span and longest gap."""
    b = _timed(read_candle_bars(spark, base).select("symbol", "moment")).where(F.col("t").isNotNull())
    b = filter_session(b, "1000", "1800").withColumn("day", F.substring("moment", 1, 8))
    b = b.repartition("symbol", "day").dropDuplicates(["symbol", "day", "t"])
    w = Window.partitionBy("symbol", "day").orderBy("t")
    b = b.withColumn("_gap", F.col("t") - F.lag("t").over(w))
    g = b.groupBy("day", "symbol").agg(
        F.count(F.lit(1)).alias("candles"),
        F.min("t").alias("_lo"),
        F.max("t").alias("_hi"),
        F.max("_gap").alias("_gap"),
    )
    return g.select(
        "day",
        "symbol",
        "candles",
        (F.col("candles") / F.lit(float(SESSION_BUCKETS_5S))).alias("coverage"),
        format_moment("_lo").alias("first_moment"),
        format_moment("_hi").alias("last_moment"),
        (F.col("_gap") / 1000.0).alias("max_gap_s"),
    )


def daily_range_from_candles(spark: SparkSession, base: str) -> DataFrame:
    """Daily open, high, low, close and candle count per instrument from candle files, all hours.

    Days are the first 8 characters of the moment and every stored row counts
    toward its day; open and close come from the smallest and largest 17-digit
    moment.
    """
    # A 17-digit moment read as a number sorts exactly as its text, and a
    # numeric ordering key keeps the aggregation hash-based.
    b = read_candle_bars(spark, base).withColumn("day", F.substring("moment", 1, 8))
    order = F.when(F.col("moment").rlike(r"^[0-9]{17}\z"), F.col("moment").cast("long"))
    return b.groupBy("day", "symbol").agg(
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.count_distinct("moment").alias("candles"),
    )


def candle_bar_checks(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows: one per (symbol, moment, failed check) with the number of rows failing it."""
    b = read_candle_bars(spark, base)
    ms = moment_ms("moment")
    lo_oc = F.least("open", "close")
    hi_oc = F.greatest("open", "close")
    checks = {
        "bad_moment": ms.isNull(),
        "off_grid": ms.isNotNull() & (F.pmod(ms, F.lit(5_000)) != 0),
        "ohlc_order": (F.col("low") > lo_oc) | (F.col("high") < hi_oc) | (F.col("low") > F.col("high")),
        "non_positive": (F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0) | (F.col("close") <= 0),
    }
    g = b.groupBy("symbol", "moment").agg(
        F.count(F.lit(1)).alias("repeated"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()],
    )
    names = [*checks, "repeated"]
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("check"),
                    (F.when(F.col(n) > 1, F.col(n)).otherwise(F.lit(0)) if n == "repeated" else F.col(n)).alias("rows"),
                )
                for n in names
            ]
        )
    )
    return g.select("symbol", "moment", rows.alias("c")).select("symbol", "moment", "c.check", "c.rows").where(
        F.col("rows") > 0
    )
