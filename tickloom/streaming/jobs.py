"""Structured Streaming jobs: trade ingest, candles, ranges, lead-lag, words and logs.

Every job reads a folder of arriving Parquet files, keeps its progress and
state in a checkpoint folder, and writes a keyed Parquet table through an
idempotent ``foreachBatch`` merge, so a stop and restart neither loses nor
double-counts input.  ``max_files`` limits the new files of one micro-batch, so that a
first start works through a backlog in steps.  The ``streaming_*`` functions start a query, drain what is available
and return the finished table as a batch DataFrame.

Candles and daily ranges keep no streaming state: deals are de-duplicated
against a day-partitioned deal store and the touched keys are recomputed
from it, so reads are bounded by the days a batch touches.  Word counts, log
stats and closes are streaming aggregations whose state (one entry per output
key) lives in the RocksDB state store and is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.moments import format_moment
from tickloom.functions.text import words_of
from tickloom.operators.logs import IO_COUNTERS, TASK_TIME_COUNTERS, clean_lines, sum_of_counters, wall_seconds
from tickloom.operators import candles as C
from tickloom.operators.trades import filter_session, priced_trades, with_bucket, with_buckets
from tickloom.plans.trade_lines import LOADED_COLUMNS, LOADED_DDL, first_line_per_deal
from tickloom.session import run_folder
from tickloom.sources.tables import CORPUS_LINES_SCHEMA, JOB_LOG_LINES_SCHEMA, TICK_LINES_SCHEMA, TICKS_SCHEMA, table_path
from tickloom.sources.trade_lines import parse_trade_lines
from tickloom.streaming.io import (
    disk_backed_state,
    drain,
    key_bucket,
    path_exists,
    read_first_rows,
    read_stored,
    start_merging,
    store_first_rows,
    store_new_rows,
    table_stream,
    upsert,
)
from tickloom.streaming.lagged import correlations_from_summaries, update_day_summaries

WORD_BUCKETS = 64
# The order of export lines; the first line of a deal is the one that counts.
FIRST_LINE = ["src_file", "line_no"]

# Result schemas of the sink tables, in output column order.
CANDLES_DDL = "symbol string, moment string, open double, high double, low double, close double, deals bigint"
RANGE_DDL = "day string, symbol string, max_price double, min_price double, deals bigint"
REJECTS_DDL = "src_file string, line_no bigint, reason string"
CORR_DDL = "symbol1 string, symbol2 string, width_s int, shift int, corr double, n_returns bigint"
LOG_STATS_DDL = "log_file string, task_ms bigint, io_bytes bigint, wall_s double"


def _append(df: DataFrame, out: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode("append").format("parquet").option("path", f"{out}/table")
    w = w.option("checkpointLocation", f"{out}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with disk_backed_state(df.sparkSession):
        return w.start()


# -- candles and daily ranges ---------------------------------------------------------------


DEALS_DDL = "symbol string, deal_id bigint, price double, ts_ms bigint, day string"


def _deals_stream(spark: SparkSession, source: str, file_glob: str | None, max_files: int | None) -> DataFrame:
    t = priced_trades(table_stream(spark, source, TICKS_SCHEMA, file_glob, max_files))
    return t.select("symbol", "deal_id", "price", "ts_ms", "day")


def session_candles_stream(
    spark: SparkSession,
    source: str,
    out: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Five-minute 10:00-18:00 candles with distinct deal counts, kept current as trades arrive.

    Each micro-batch stores the deals not seen before in ``<out>/deals``
    (partitioned by day, checked against the batch's days only), then
    recomputes the candles of the buckets it touched from the stored deals of
    those days and merges them into ``<out>/table`` by (symbol, moment).  A
    copy arriving in a later batch is not stored twice; a late deal updates
    its bucket.  There is no per-deal streaming state: de-duplication lives
    in the deal store, whose reads are bounded by the days a batch touches.
    """
    deals_in = _deals_stream(spark, source, file_glob, max_files)
    deals, table = f"{out}/deals", f"{out}/table"
    schema = spark.createDataFrame([], DEALS_DDL).schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        in_session = filter_session(batch.withColumn("ms_of_day", F.pmod("ts_ms", F.lit(86_400_000))), "1000", "1800")
        new = store_new_rows(in_session.drop("ms_of_day"), deals, "deal_id", "day", batch_id)
        days = [r[0] for r in new.select("day").distinct().collect()]
        if not days:
            return
        touched = with_bucket(new, 300_000).select("symbol", "bucket_ms").distinct()
        stored = with_bucket(read_stored(spark, deals, schema, "day", days), 300_000)
        stored = stored.join(touched, ["symbol", "bucket_ms"], "left_semi")
        c = C.ohlc(stored, ["symbol", "bucket_ms"], count_deals=True)
        rows = c.select(
            "symbol", format_moment("bucket_ms").alias("moment"), "open", "high", "low", "close", "deals"
        ).withColumn("day", F.substring("moment", 1, 8))
        upsert(rows, table, ["symbol", "moment"], "day")

    return start_merging(deals_in, f"{out}/checkpoint", sink, "append", available_now)


def daily_range_stream(
    spark: SparkSession,
    source: str,
    out: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Running daily high, low and distinct deals per instrument; late rows count toward their own day.

    Deals are de-duplicated against the deal store (``<out>/deals``) as in
    :func:`session_candles_stream`; the touched (day, symbol) ranges are
    recomputed from the stored deals and merged into ``<out>/table``.
    """
    deals_in = _deals_stream(spark, source, file_glob, max_files)
    deals, table = f"{out}/deals", f"{out}/table"
    schema = spark.createDataFrame([], DEALS_DDL).schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = store_new_rows(batch, deals, "deal_id", "day", batch_id)
        touched = new.select("day", "symbol").distinct()
        days = [r[0] for r in touched.select("day").distinct().collect()]
        if not days:
            return
        stored = read_stored(spark, deals, schema, "day", days).join(touched, ["day", "symbol"], "left_semi")
        upsert(C.daily_range(stored, count_deals=True), table, ["day", "symbol"], "day")

    return start_merging(deals_in, f"{out}/checkpoint", sink, "append", available_now)


# -- raw line ingest ------------------------------------------------------------------------


def trade_ingest_stream(
    spark: SparkSession,
    source: str,
    out: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Typed trade table from arriving export lines, with a quarantine of rejected lines.

    ``<out>/trades`` keeps one row per deal number, from its line with the
    smallest (src_file, line_no) whatever the arrival order and the days of
    its copies, partitioned by ``trade_day``; read it with
    :func:`ingested_trades`.  ``<out>/rejects`` holds rejected lines with
    their reason, one partition per micro-batch, overwritten on replay.
    """
    lines = table_stream(spark, source, TICK_LINES_SCHEMA, file_glob, max_files)
    trades, rejects = f"{out}/trades", f"{out}/rejects"

    def sink(batch: DataFrame, batch_id: int) -> None:
        p = parse_trade_lines(batch)
        (
            p.where(F.col("reason").isNotNull())
            .select("src_file", "line_no", "reason", "line", F.lit(batch_id).alias("batch"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(rejects)
        )
        valid = p.where(~F.col("header") & F.col("reason").isNull())
        rows = first_line_per_deal(valid).select(*LOADED_COLUMNS, F.substring("moment", 1, 8).alias("trade_day"))
        store_first_rows(rows, trades, "deal_id", FIRST_LINE, "trade_day", batch_id)

    return start_merging(lines, f"{out}/checkpoint", sink, "append", available_now)


def ingested_trades(spark: SparkSession, out: str) -> DataFrame:
    """The typed trades that :func:`trade_ingest_stream` keeps under ``out``, one row per deal number."""
    schema = spark.createDataFrame([], LOADED_DDL).schema
    return read_first_rows(spark, f"{out}/trades", schema, "deal_id", FIRST_LINE).select(*LOADED_COLUMNS)


def reject_stream(
    spark: SparkSession,
    source: str,
    out: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Rejected export lines with file, line number and the first rule they break, as a stream of their own.

    Lines are appended to ``<out>/table`` through the file sink's commit log,
    so each appears exactly once across restarts.
    """
    p = parse_trade_lines(table_stream(spark, source, TICK_LINES_SCHEMA, file_glob, max_files))
    rejects = p.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason")
    return _append(rejects, out, available_now)


# -- lead-lag correlations ------------------------------------------------------------------


def lagged_correlations_stream(
    spark: SparkSession,
    source: str,
    out: str,
    file_glob: str | None = None,
    widths_s: tuple[int, ...] = (60, 300),
    shifts: tuple[int, ...] = (-2, -1, 0, 1, 2),
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Lead-lag correlations kept current as trades arrive, updated incrementally by day.

    Closes (last price by deal number per width, symbol and bucket) merge
    exactly under late and repeated deals, so they need no de-duplication
    state.  ``<out>/closes`` is keyed by (width, symbol, bucket); after each
    batch the day summaries that its earliest close can touch are recomputed
    (:mod:`tickloom.streaming.lagged`) and ``<out>/correlations`` is merged
    from them.
    """
    t = priced_trades(table_stream(spark, source, TICKS_SCHEMA, file_glob, max_files)).select("symbol", "deal_id", "price", "ts_ms")
    closes = (
        with_buckets(t, [w * 1000 for w in widths_s])
        .groupBy("width_ms", "symbol", "bucket_ms")
        .agg(F.max_by("price", "deal_id").alias("close"))
    )
    closes_table, corr_table = f"{out}/closes", f"{out}/correlations"
    signed = sorted({int(k) for k in shifts} | {-int(k) for k in shifts})

    summary_table = f"{out}/day_summaries"

    def sink(batch: DataFrame, _: int) -> None:
        rows = batch.withColumn("day", F.floor(F.col("bucket_ms") / F.lit(86_400_000)).cast("long"))
        first = rows.agg(F.min("bucket_ms")).first()[0]
        if first is None:
            return
        upsert(rows, closes_table, ["width_ms", "symbol", "bucket_ms"], "day")
        update_day_summaries(spark, closes_table, summary_table, first, signed)
        correlations_from_summaries(spark, summary_table).write.mode("overwrite").parquet(corr_table)

    return start_merging(closes, f"{out}/checkpoint", sink, "update", available_now)


# -- words and logs -------------------------------------------------------------------------


def word_counts_stream(
    spark: SparkSession,
    source: str,
    out: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Word counts over arriving text lines; ``<out>/table`` is keyed by word in hash buckets."""
    lines = table_stream(spark, source, CORPUS_LINES_SCHEMA, file_glob, max_files)
    counts = lines.select(F.explode(words_of("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    table = f"{out}/table"

    def sink(batch: DataFrame, _: int) -> None:
        upsert(batch.withColumn("bucket", key_bucket(["word"], WORD_BUCKETS)), table, ["word"], "bucket")

    return start_merging(counts, f"{out}/checkpoint", sink, "update", available_now)


def current_top_words(spark: SparkSession, table: str) -> DataFrame:
    """The word table with ``top`` marking every word tied for the largest count."""
    words = spark.read.parquet(table).select("word", "n")
    return words.withColumn("top", F.col("n") == words.agg(F.max("n")).scalar())


def job_log_stats_stream(
    spark: SparkSession,
    source: str,
    out: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Per-run task time, storage bytes and wall time, updated as log lines land in any number of batches."""
    c = clean_lines(table_stream(spark, source, JOB_LOG_LINES_SCHEMA, file_glob, max_files))
    wall = wall_seconds("text")
    stats = c.groupBy("log_file").agg(
        F.sum(sum_of_counters("text", TASK_TIME_COUNTERS)).cast("long").alias("task_ms"),
        F.sum(sum_of_counters("text", IO_COUNTERS)).cast("long").alias("io_bytes"),
        F.max_by(wall, F.when(wall.isNotNull(), F.col("line_no"))).alias("wall_s"),
    )
    table = f"{out}/table"

    def sink(batch: DataFrame, _: int) -> None:
        upsert(batch.withColumn("bucket", key_bucket(["log_file"], 16)), table, ["log_file"], "bucket")

    return start_merging(stats, f"{out}/checkpoint", sink, "update", available_now)


# -- event-time candles with a watermark ----------------------------------------------------


def watermarked_candles_stream(
    spark: SparkSession,
    source: str,
    out: str,
    file_glob: str | None = None,
    delay: str = "10 minutes",
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Emit each five-minute candle once, after the watermark passes its end.

    Event time is the deal moment.  Deals older than the watermark (the
    latest moment seen minus ``delay``) are dropped, repeated exports of a deal
    count once, and each candle is appended exactly once to ``<out>/table``
    through the file sink's own commit log.
    """
    t = priced_trades(table_stream(spark, source, TICKS_SCHEMA, file_glob, max_files))
    t = t.withColumn("event_time", F.timestamp_millis("ts_ms"))
    c = (
        t.withWatermark("event_time", delay)
        .dropDuplicates(["deal_id", "event_time"])
        .groupBy(F.window("event_time", "5 minutes"), "symbol")
        .agg(
            F.min_by("price", "deal_id").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "deal_id").alias("close"),
            F.count(F.lit(1)).alias("deals"),
        )
        .select(
            "symbol",
            format_moment(F.unix_millis(F.col("window.start"))).alias("moment"),
            "open",
            "high",
            "low",
            "close",
            "deals",
        )
    )
    return _append(c, out, available_now)


# -- registered jobs: drain the stored table as a stream and return the result ----------------


def _read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read a sink table with an explicit schema (partition values such as days stay text)."""
    if not path_exists(spark, table):
        raise RuntimeError(f"stream produced no table at {table}")
    t = spark.read.schema(schema).parquet(table)
    return t.select(*[f.name for f in spark.createDataFrame([], schema).schema.fields])


def streaming_session_candles(spark: SparkSession, base: str) -> DataFrame:
    """Stream the trade table through :func:`session_candles_stream` and return the finished candle table."""
    out = run_folder(spark, "streaming_session_candles")
    drain(session_candles_stream(spark, table_path(base, "ticks"), out))
    return _read(spark, f"{out}/table", CANDLES_DDL)


def streaming_daily_range(spark: SparkSession, base: str) -> DataFrame:
    """Stream the trade table through :func:`daily_range_stream` and return the daily ranges."""
    out = run_folder(spark, "streaming_daily_range")
    drain(daily_range_stream(spark, table_path(base, "ticks"), out))
    return _read(spark, f"{out}/table", RANGE_DDL)


def streaming_trade_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the raw export lines through :func:`trade_ingest_stream` and return the typed trade table."""
    out = run_folder(spark, "streaming_trade_ingest")
    drain(trade_ingest_stream(spark, table_path(base, "tick_lines"), out))
    return ingested_trades(spark, out)


def streaming_trade_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Stream the raw export lines through :func:`reject_stream` and return the rejected lines."""
    out = run_folder(spark, "streaming_trade_quarantine")
    drain(reject_stream(spark, table_path(base, "tick_lines"), out))
    return _read(spark, f"{out}/table", REJECTS_DDL)


def streaming_lagged_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Stream the trade table through :func:`lagged_correlations_stream` (1 and 5 minutes, shifts -2..2)."""
    out = run_folder(spark, "streaming_lagged_correlations")
    drain(lagged_correlations_stream(spark, table_path(base, "ticks"), out))
    return _read(spark, f"{out}/correlations", CORR_DDL)


def streaming_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the text lines through :func:`word_counts_stream` and return counts with the top words marked."""
    out = run_folder(spark, "streaming_word_counts")
    drain(word_counts_stream(spark, table_path(base, "corpus_lines"), out))
    return current_top_words(spark, f"{out}/table")


def streaming_job_log_stats(spark: SparkSession, base: str) -> DataFrame:
    """Stream the job-log lines through :func:`job_log_stats_stream` and return the per-run figures."""
    out = run_folder(spark, "streaming_job_log_stats")
    drain(job_log_stats_stream(spark, table_path(base, "job_log_lines"), out))
    return _read(spark, f"{out}/table", LOG_STATS_DDL)


def watermarked_candle_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the trade table through :func:`watermarked_candles_stream` and return the emitted candles."""
    out = run_folder(spark, "watermarked_candle_stream")
    drain(watermarked_candles_stream(spark, table_path(base, "ticks"), out))
    return spark.read.parquet(f"{out}/table")


__all__ = [
    "current_top_words",
    "daily_range_stream",
    "ingested_trades",
    "job_log_stats_stream",
    "lagged_correlations_stream",
    "reject_stream",
    "session_candles_stream",
    "streaming_daily_range",
    "streaming_job_log_stats",
    "streaming_lagged_correlations",
    "streaming_session_candles",
    "streaming_trade_ingest",
    "streaming_trade_quarantine",
    "streaming_word_counts",
    "trade_ingest_stream",
    "watermarked_candle_stream",
    "watermarked_candles_stream",
    "word_counts_stream",
]
