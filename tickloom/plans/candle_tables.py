"""Candle outputs that other jobs consume: exported candle files and a day-partitioned candle table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import candles as C
from tickloom.operators.trades import filter_days, filter_session, priced_trades
from tickloom.plans.trade_lines import LOADED_DDL
from tickloom.session import run_folder
from tickloom.sources.tables import read_ticks
from tickloom.sources.writers import gathered_by, read_candle_lines, write_candle_files
from tickloom.streaming.io import path_exists

CANDLE_TABLE_DDL = (
    "symbol string, moment string, open double, high double, low double, close double, deals bigint, "
    "day string, run string"
)
PROGRESS_DDL = "day string, run string"


def export_candle_files(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write five-minute session candles as per-instrument candle files and return the written lines.

    One folder per symbol, lines ``symbol,moment,open,high,low,close`` ordered
    by moment, no header.  Rerunning replaces the folder.
    The returned rows are read back from the files: ``symbol, moment, line``.
    """
    out = output or run_folder(spark, "export_candle_files")
    t = filter_session(priced_trades(read_ticks(spark, base).select("symbol", "moment", "deal_id", "price")), "1000", "1800")
    write_candle_files(C.candles(t, 300_000), out)
    return read_candle_lines(spark, out)


def _day_candles(spark: SparkSession, base: str, days: list[str], trades: str | None = None) -> DataFrame:
    if trades is not None:
        # A day-partitioned trade table (as load_trade_lines writes it): only
        # the batch's day partitions are listed and read.
        loaded = spark.read.schema(LOADED_DDL).parquet(trades).where(F.col("trade_day").isin(days))
        ticks = loaded.select("symbol", "moment", "deal_id", "price")
    else:
        ticks = read_ticks(spark, base).select("symbol", "moment", "deal_id", "price")
    ticks = filter_days(ticks, min(days), max(days), inclusive_end=True)
    t = priced_trades(ticks).where(F.col("day").isin(days))
    c = C.candles(filter_session(t, "1000", "1800"), 300_000, count_deals=True)
    return c.withColumn("day", F.substring("moment", 1, 8))


def finished_runs(spark: SparkSession, table_root: str) -> dict[str, str]:
    """The last finished run of every day recorded in ``<table_root>/progress``."""
    progress = f"{table_root}/progress"
    if not path_exists(spark, progress):
        return {}
    return {r["day"]: r["run"] for r in _last_runs(spark, table_root).collect()}


def _last_runs(spark: SparkSession, table_root: str) -> DataFrame:
    progress = spark.read.schema(PROGRESS_DDL).parquet(f"{table_root}/progress")
    return progress.groupBy("day").agg(F.max("run").alias("run"))


def update_candles_by_day(
    spark: SparkSession,
    base: str,
    table_root: str,
    days: list[str] | None = None,
    batch_days: int | None = None,
    redo: bool = False,
    trades: str | None = None,
) -> None:
    """Bring the candle table at ``<table_root>/candles`` up to date.

    Missing days are computed from the trade rows in one pass, or
    ``batch_days`` at a time.  Each batch adds its candles as a new run and
    then records (day, run) in ``<table_root>/progress``.  Readers see only a
    day's last recorded run, so reprocessing a day (for late deals) replaces
    all its candles, also when none are left, and a batch that stops half way
    changes nothing.  A restart skips recorded days unless ``redo`` is set.
    Batches can come in any order and may repeat days.  ``trades`` may name
    the day-partitioned trade table written by ``load_trade_lines``; each
    batch then reads only its own day partitions.
    """
    if days is None:
        t = priced_trades(read_ticks(spark, base).select("symbol", "moment", "deal_id", "price"))
        days = sorted(r[0] for r in t.select("day").distinct().collect())
    done = finished_runs(spark, table_root)
    todo = [d for d in dict.fromkeys(days) if redo or d not in done]
    # Run names sort in the order of their batches; the random part keeps what a stopped batch left apart.
    number = max((int(run.split("-")[0]) for run in done.values()), default=0)
    size = batch_days or max(len(todo), 1)
    for i in range(0, len(todo), size):
        batch = todo[i : i + size]
        number += 1
        run = f"{number:010d}-{uuid.uuid4().hex}"
        candles = gathered_by(_day_candles(spark, base, batch, trades), "day").withColumn("run", F.lit(run))
        candles.write.mode("append").partitionBy("day", "run").parquet(f"{table_root}/candles")
        finished = spark.createDataFrame([(d, run) for d in batch], PROGRESS_DDL).coalesce(1)
        finished.write.mode("append").parquet(f"{table_root}/progress")


def read_candle_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The candle table as ``symbol, moment, open, high, low, close, deals``, each day from its last finished run."""
    t = spark.read.schema(CANDLE_TABLE_DDL).parquet(f"{table_root}/candles")
    t = t.join(_last_runs(spark, table_root), ["day", "run"], "left_semi")
    return t.select("symbol", "moment", "open", "high", "low", "close", "deals")


def incremental_candles_by_day(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Build the day-partitioned candle table and return it."""
    root = output or run_folder(spark, "incremental_candles_by_day")
    update_candles_by_day(spark, base, root)
    return read_candle_table(spark, root)
