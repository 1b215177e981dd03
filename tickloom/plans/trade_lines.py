"""Jobs over raw trade export lines (the ``tick_lines`` table).

Lines are typed once by :func:`tickloom.sources.trade_lines.parse_trade_lines`.
Overlapping exports repeat deal lines, and a copy can differ from the
original, so the candle jobs here order equal deal numbers by
``(deal id, time, price)``: the smallest triple opens and the largest closes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.moments import format_moment
from tickloom.operators import candles as C
from tickloom.operators.correlation import pearson_from_moments
from tickloom.operators.pair_moments import PAIR_KEYS, pair_moments
from tickloom.operators.pairs import signed_shifts
from tickloom.operators.trades import (
    filter_days,
    filter_session,
    filter_session_aligned,
    filter_symbols,
    priced_trades,
    with_bucket,
)
from tickloom.session import run_folder, scratch_folder
from tickloom.sources.tables import read_tick_lines
from tickloom.sources.trade_lines import parse_trade_lines, usable_deals
from tickloom.sources.writers import gathered_by, read_candle_lines, write_candle_files, write_report

FIVE_MIN = 300_000


def deals_from_lines(lines: DataFrame, **kw) -> DataFrame:
    """Typed usable deals (``symbol, moment, deal_id, price, ts_ms, ms_of_day, day``) from raw lines."""
    d = usable_deals(lines, **kw)
    return d.select("src_file", "line_no", "symbol", "moment", "deal_id", "price", "ts_ms", "ms_of_day").withColumn(
        "day", F.substring("moment", 1, 8)
    )


def _deals(spark: SparkSession, base: str, **kw) -> DataFrame:
    return deals_from_lines(read_tick_lines(spark, base), **kw)


def candles_from_lines(
    lines: DataFrame,
    width_ms: int = FIVE_MIN,
    securities: str | None = ".*",
    date_from: str | None = None,
    date_to: str | None = None,
    time_from: str | None = "1000",
    time_to: str | None = "1800",
    rule: str = "ceil",
) -> DataFrame:
    """OHLC candles from raw trade lines with the candle jobs' parameters.

    ``rule='ceil'``: session ends snapped inward, end day included, grid from
    the epoch.  ``rule='floor'``: ends floored, end day excluded, grid from
    each midnight.  ``rule='half_open'``: ``[from, to)`` times and days.  The
    symbol pattern must match the whole symbol.  Equal deal numbers are
    ordered by (deal id, time, price).
    """
    d = filter_symbols(deals_from_lines(lines), securities, match="full")
    d = filter_days(d, date_from, date_to, inclusive_end=(rule == "ceil"))
    if rule == "half_open":
        d = filter_session(d, time_from, time_to)
        origin = "midnight"
    else:
        d = filter_session_aligned(d, time_from, time_to, width_ms, rule)
        origin = "epoch" if rule == "ceil" else "midnight"
    return C.candles(d, width_ms, origin=origin, break_ties=True)


def lagged_from_lines(
    lines: DataFrame,
    widths_s: list[int] = (5, 10),
    shifts: list[int] = (0, 1, 2),
    securities: str | None = ".*",
    date_from: str | None = None,
    date_to: str | None = None,
    time_from: str | None = None,
    time_to: str | None = None,
) -> DataFrame:
    """Lead-lag correlation grid from raw lines with the lag job's parameters.

    Lines need exactly eight fields; the symbol pattern matches the start of
    the symbol; days are ``[from, to)`` and times ``[from, to)`` on the trade.
    Each requested shift is computed in both directions.
    """
    d = filter_symbols(deals_from_lines(lines, exact_fields=8), securities, match="prefix")
    d = filter_session(filter_days(d, date_from, date_to), time_from, time_to)
    closes = C.close_series(d, [w * 1000 for w in widths_s], break_ties=True).drop("last_deal_id")
    corr = pearson_from_moments(pair_moments(closes, signed_shifts(list(shifts))), PAIR_KEYS, min_returns=2)
    return corr.select(
        "symbol1", "symbol2", (F.col("width_ms") / 1000).cast("int").alias("width_s"), "shift", "corr"
    )


def lagged_report_line():
    """``symbol1 symbol2 width shift corr`` report lines."""
    return F.concat_ws(" ", "symbol1", "symbol2", "width_s", "shift", F.col("corr").cast("string"))


def daily_report_line():
    """``day symbol max min`` report lines (maximum first)."""
    return F.concat_ws(" ", "day", "symbol", F.col("max_price").cast("string"), F.col("min_price").cast("string"))


def daily_price_report(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Each day's highest and lowest price per instrument, written as ``day symbol max min``.

    The deal number is not checked.  The report is totally ordered by day then
    symbol across its part files; the returned rows are read back from it.
    """
    out = output or run_folder(spark, "daily_price_report")
    r = C.daily_range(_deals(spark, base, require_id=False))
    write_report(r, out, daily_report_line(), ["day", "symbol"])
    f = F.split("value", " ", -1)
    back = spark.read.text(out).select(
        F.get(f, 0).alias("day"),
        # A symbol can hold spaces; it is everything between the day and the two prices.
        F.array_join(F.slice(f, 2, F.size(f) - 3), " ").alias("symbol"),
        F.get(f, F.size(f) - 2).cast("double").alias("max_price"),
        F.get(f, F.size(f) - 1).cast("double").alias("min_price"),
    )
    return back.orderBy("day", "symbol")


def _written_candles(spark: SparkSession, candles: DataFrame, job: str, output: str | None) -> DataFrame:
    out = output or run_folder(spark, job)
    write_candle_files(candles, out)
    back = read_candle_lines(spark, out)
    f = F.split("line", ",", -1)
    n = F.size(f)
    # The symbol is everything before the last five fields.
    return back.select(
        F.array_join(F.slice(f, 1, n - 5), ",").alias("symbol"),
        F.get(f, n - 5).alias("moment"),
        *[F.get(f, n - 4 + i).cast("double").alias(c) for i, c in enumerate(["open", "high", "low", "close"])],
    )


def candles_ceil_rule(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Five-minute candles, session ends snapped inward, epoch grid, one output folder per instrument.

    ``params`` are those of :func:`candles_from_lines` (width, securities, days, times).
    """
    c = candles_from_lines(read_tick_lines(spark, base), rule="ceil", **params)
    return _written_candles(spark, c, "candles_ceil_rule", output)


def candles_floor_rule(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Five-minute candles, session ends floored, grid from each midnight, one folder per instrument."""
    c = candles_from_lines(read_tick_lines(spark, base), rule="floor", **params)
    return _written_candles(spark, c, "candles_floor_rule", output)


def candles_for_date_range(
    spark: SparkSession, base: str, date_from: str = "20250310", date_to: str = "20250314"
) -> DataFrame:
    """Five-minute session candles for a range of trading days, end day included."""
    # Same as the half-open candle rule with the end day included.
    d = filter_days(_deals(spark, base), date_from, date_to, inclusive_end=True)
    d = filter_session(d, "1000", "1800")
    return C.candles(d, FIVE_MIN, break_ties=True)


def candle_rule_differences(spark: SparkSession, base: str) -> DataFrame:
    """Buckets where the inward-snapped (A) and floored (B) session rules give different candles.

    A's session is contained in B's, so both candle sets come from one
    aggregation over B's deals, with A's measures restricted to A's deals;
    no join is needed.
    """
    a_lo, a_hi = 36_000_000, 64_500_000
    b_lo, b_hi = 36_000_000, 64_800_000
    d = _deals(spark, base).where(F.col("ms_of_day").between(b_lo, b_hi))
    d = with_bucket(d, FIVE_MIN).withColumn("_in_a", F.col("ms_of_day").between(a_lo, a_hi))
    key = F.struct("deal_id", "ts_ms", "price")
    key_a = F.when(F.col("_in_a"), key)
    price_a = F.when(F.col("_in_a"), F.col("price"))
    g = d.groupBy("symbol", "bucket_ms").agg(
        F.min_by("price", key).alias("o_b"),
        F.max("price").alias("h_b"),
        F.min("price").alias("l_b"),
        F.max_by("price", key).alias("c_b"),
        F.min_by(price_a, key_a).alias("o_a"),
        F.max(price_a).alias("h_a"),
        F.min(price_a).alias("l_a"),
        F.max_by(price_a, key_a).alias("c_a"),
        F.max(F.col("_in_a")).alias("in_a"),
    )
    same = (
        (F.col("o_a") == F.col("o_b"))
        & (F.col("h_a") == F.col("h_b"))
        & (F.col("l_a") == F.col("l_b"))
        & (F.col("c_a") == F.col("c_b"))
    )
    return g.where(~F.col("in_a") | ~same).select(
        "symbol",
        format_moment("bucket_ms").alias("moment"),
        "in_a",
        F.lit(True).alias("in_b"),
        F.when(F.col("in_a"), F.col("o_a") == F.col("o_b")).alias("same_open"),
        F.when(F.col("in_a"), F.col("c_a") == F.col("c_b")).alias("same_close"),
    )


def lagged_correlations(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Lead-lag grid (widths 5 and 10 s, shifts 0..2 both ways) from raw lines, written as one ranked report.

    The report has lines ``symbol1 symbol2 width shift corr``, by absolute
    coefficient descending; the rows are returned in the same order.
    """
    out = output or run_folder(spark, "lagged_correlations")
    corr = lagged_from_lines(read_tick_lines(spark, base), [5, 10], [0, 1, 2], ".*")
    order = [F.abs("corr").desc(), "symbol1", "symbol2", "width_s", "shift"]
    return write_report(corr, out, lagged_report_line(), order, single_file=True)


def lagged_correlations_for_prefix(spark: SparkSession, base: str, pattern: str = "[A-M][A-Z][HMUZ]") -> DataFrame:
    """Lead-lag correlations for instruments whose code begins with ``pattern`` (widths 60, 300 s; shifts -1..1)."""
    return lagged_from_lines(read_tick_lines(spark, base), [60, 300], [0, 1], pattern)


def trade_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every line that is neither a header nor a usable deal, with the first rule it breaks."""
    p = parse_trade_lines(read_tick_lines(spark, base))
    return p.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason", "line")


def _valid_lines(spark: SparkSession, base: str) -> DataFrame:
    p = parse_trade_lines(read_tick_lines(spark, base))
    return p.where(~F.col("header") & F.col("reason").isNull())


def trade_line_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per export file: lines, headers, valid and rejected lines, deals seen earlier elsewhere, time covered."""
    p = parse_trade_lines(read_tick_lines(spark, base))
    valid = p.where(~F.col("header") & F.col("reason").isNull())
    first = Window.partitionBy("deal_id").orderBy("src_file", "line_no")
    rep = valid.select("src_file", (F.row_number().over(first) > 1).alias("_rep"))
    per_file = p.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("header"), 1)).alias("headers"),
        F.count(F.when(~F.col("header") & F.col("reason").isNull(), 1)).alias("valid"),
        F.min(F.when(~F.col("header") & F.col("reason").isNull(), F.col("ts_ms"))).alias("_lo"),
        F.max(F.when(~F.col("header") & F.col("reason").isNull(), F.col("ts_ms"))).alias("_hi"),
    )
    repeated = rep.groupBy("src_file").agg(F.count(F.when(F.col("_rep"), 1)).alias("repeated"))
    s = per_file.join(repeated, "src_file", "left")
    return s.select(
        "src_file",
        "lines",
        "headers",
        "valid",
        (F.col("lines") - F.col("headers") - F.col("valid")).alias("rejected"),
        F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"),
        format_moment("_lo").alias("first_moment"),
        format_moment("_hi").alias("last_moment"),
    )


def repeated_deal_lines(spark: SparkSession, base: str) -> DataFrame:
    """Deal numbers found on two or more usable lines: how many, where first, and whether the copies agree."""
    v = _valid_lines(spark, base).withColumn("_text", F.regexp_replace("line", r"\r\z", ""))
    g = v.groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.struct("src_file", "line_no")).alias("_first"),
        (F.min("_text") == F.max("_text")).alias("same_text"),
    )
    return g.where(F.col("lines") >= 2).select(
        "deal_id",
        "lines",
        F.col("_first.src_file").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
        "same_text",
    )


LOADED_DDL = (
    "deal_id bigint, symbol string, board string, moment string, price double, volume int, open_pos int, "
    "direction string, src_file string, line_no bigint, trade_day string"
)
LOADED_COLUMNS = [
    "deal_id",
    "symbol",
    "board",
    "moment",
    "price",
    "volume",
    "open_pos",
    "direction",
    "src_file",
    "line_no",
]


def first_line_per_deal(valid: DataFrame) -> DataFrame:
    """Keep, for every deal number, the line with the smallest (src_file, line_no)."""
    w = Window.partitionBy("deal_id").orderBy("src_file", "line_no")
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def load_trade_lines(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Ingest raw lines into a de-duplicated trade table partitioned by trading day.

    Writes ``<output>/trades`` (partitioned by ``trade_day``), the quarantine
    ``<output>/rejects`` (file, line number, reason, line) and
    ``<output>/counts`` (read, loaded, skipped headers, rejected).  The raw
    lines are read and parsed once, into a folder that goes at the end; the
    outputs are replaced from it, so a rerun leaves every deal exactly once.
    Returns the loaded table read back.
    """
    out = output or run_folder(spark, "load_trade_lines")
    p = parse_trade_lines(read_tick_lines(spark, base))
    p = p.select(*LOADED_COLUMNS, "header", "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))
    with scratch_folder(spark, "parsed_trade_lines") as folder:
        p.write.parquet(folder)
        parsed = spark.read.schema(p.schema).parquet(folder)
        valid = parsed.where(~F.col("header") & F.col("reason").isNull())
        loaded = first_line_per_deal(valid).select(*LOADED_COLUMNS, F.substring("moment", 1, 8).alias("trade_day"))
        gathered_by(loaded, "trade_day").write.mode("overwrite").partitionBy("trade_day").parquet(f"{out}/trades")
        parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason", "line").write.mode(
            "overwrite"
        ).parquet(f"{out}/rejects")
        counts = parsed.agg(
            F.count(F.lit(1)).alias("read"),
            F.count(F.when(F.col("header"), 1)).alias("skipped"),
            F.count("reason").alias("rejected"),
        ).first()
    table = read_loaded_trades(spark, out)
    summary = counts.asDict() | {"loaded": table.count()}
    spark.createDataFrame([(json.dumps(summary),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out}/counts"
    )
    return table.select(*LOADED_COLUMNS)


def read_loaded_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trade table that :func:`load_trade_lines` wrote under ``root``, with its ``trade_day``."""
    return spark.read.schema(LOADED_DDL).parquet(f"{root}/trades")


def candles_from_loaded_trades(
    spark: SparkSession, base: str, date_from: str = "20250331", date_to: str = "20250404", loaded: str | None = None
) -> DataFrame:
    """Five-minute session candles of a range of days, end day included, from the loaded trade table.

    ``loaded`` names the output folder of an earlier :func:`load_trade_lines`;
    without it the lines of ``base`` are loaded first.  Only the partitions of
    the range are read.
    """
    if loaded is None:
        loaded = run_folder(spark, "candles_from_loaded_trades")
        load_trade_lines(spark, base, loaded)
    days = F.col("trade_day").between(date_from, date_to)
    t = read_loaded_trades(spark, loaded).where(days).select("symbol", "moment", "deal_id", "price")
    return C.candles(filter_session(priced_trades(t), "1000", "1800"), FIVE_MIN)


def daily_volume_report(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Whole job: deals, volume, turnover, average price, buy and sell volume and open interest per day and instrument.

    Counts each deal once, from its first line, and only lines of exactly
    eight fields.  A missing volume adds nothing; ``vwap`` is null without
    volume.  Open interest is that of the day's highest deal number that has
    one.  Written as lines of the columns joined by spaces, ordered by day and
    symbol, with ``-`` for null.
    """
    out = output or run_folder(spark, "daily_volume_report")
    d = first_line_per_deal(usable_deals(read_tick_lines(spark, base), exact_fields=8))
    volume = F.coalesce(F.col("volume").cast("long"), F.lit(0))
    g = d.groupBy(F.substring("moment", 1, 8).alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(volume).alias("volume"),
        F.sum(F.col("price") * volume).alias("turnover"),
        F.sum(F.when(F.col("direction") == "B", volume).otherwise(0)).alias("buy_volume"),
        F.sum(F.when(F.col("direction") == "S", volume).otherwise(0)).alias("sell_volume"),
        F.max_by("open_pos", F.when(F.col("open_pos").isNotNull(), F.col("deal_id"))).cast("long").alias("open_interest"),
    )
    vwap = F.when(F.col("volume") != 0, F.col("turnover") / F.col("volume")).alias("vwap")
    r = g.select("day", "symbol", "deals", "volume", "turnover", vwap, "buy_volume", "sell_volume", "open_interest")
    line = F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in r.columns])
    return write_report(r, out, line, ["day", "symbol"])
