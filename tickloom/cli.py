"""Command-line runner for the batch jobs, with the ``candle.*`` parameter names.

    python -m tickloom candles --input deals/ --output out/ --candle.width 300000 \\
        --candle.securities 'SBER.*' --candle.date.from 20110111 --candle.date.to 20110112 \\
        --candle.time.from 1000 --candle.time.to 1800 --rule ceil

Inputs are raw files (``--input``, a folder or glob of text/CSV files) or a
folder of stored Parquet tables (``--tables``).  Run it with ``spark-submit``
on a cluster; the session comes from the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.logs import run_stats
from tickloom.plans import candles as candle_jobs
from tickloom.plans import text as text_jobs
from tickloom.plans import trade_lines as line_jobs
from tickloom.operators import candles as C
from tickloom.sources import tables
from tickloom.sources.candle_files import read_candle_files
from tickloom.sources.text_files import read_log_files, read_text_lines, read_trade_files
from tickloom.sources.writers import write_candle_files, write_report


def _ints(text: str) -> list[int]:
    return [int(x) for x in text.split(",") if x.strip()]


def _lines(spark: SparkSession, args, table: str, reader) -> DataFrame:
    if args.tables:
        return tables.read_table(spark, args.tables, table)
    return reader(spark, args.input)


def _params(args) -> dict:
    return {
        "date_from": args.date_from,
        "date_to": args.date_to,
        "time_from": args.time_from,
        "time_to": args.time_to,
    }


def run_top_words(spark, args) -> None:
    """Most frequent word or words, ties kept, as ``word<TAB>n``."""
    lines = _lines(spark, args, "corpus_lines", read_text_lines)
    write_report(text_jobs.top_words_of(lines), args.output, text_jobs.tab_report_line("word"), ["word"], True)


def run_word_lengths(spark, args) -> None:
    """Word occurrences per length as ``word_len<TAB>n``."""
    lines = _lines(spark, args, "corpus_lines", read_text_lines)
    h = text_jobs.length_histogram_of(lines, utf16=args.utf16)
    write_report(h, args.output, text_jobs.tab_report_line("word_len"), ["word_len"], True)


def run_daily_range(spark, args) -> None:
    """Daily highest and lowest price per instrument as ``day symbol max min``."""
    lines = _lines(spark, args, "tick_lines", read_trade_files)
    r = C.daily_range(line_jobs.deals_from_lines(lines, require_id=False))
    write_report(r, args.output, line_jobs.daily_report_line(), ["day", "symbol"])


def run_candles(spark, args) -> None:
    """OHLC candles written as one folder of candle lines per instrument."""
    lines = _lines(spark, args, "tick_lines", read_trade_files)
    c = line_jobs.candles_from_lines(
        lines, width_ms=args.width, securities=args.securities, rule=args.rule, **_params(args)
    )
    write_candle_files(c, args.output)


def run_correlation(spark, args) -> None:
    """Pair return correlations of candle files as ``symbol1,symbol2<TAB>corr``."""
    bars = tables.read_candle_bars(spark, args.tables) if args.tables else read_candle_files(spark, args.input, args.sep)
    corr = candle_jobs.correlations_from_candles(bars, **_params(args)).select("symbol1", "symbol2", "corr")
    order = [F.abs("corr").desc(), "symbol1", "symbol2"]
    write_report(corr, args.output, candle_jobs.correlation_report_line(), order)


def run_lagged(spark, args) -> None:
    """Lead-lag correlation grid as ``symbol1 symbol2 width shift corr``."""
    lines = _lines(spark, args, "tick_lines", read_trade_files)
    corr = line_jobs.lagged_from_lines(
        lines, _ints(args.widths), _ints(args.shifts), securities=args.securities, **_params(args)
    )
    order = [F.abs("corr").desc(), "symbol1", "symbol2", "width_s", "shift"]
    write_report(corr, args.output, line_jobs.lagged_report_line(), order, True)


def run_log_stats(spark, args) -> None:
    """Task time, storage bytes and wall time per job log."""
    logs = _lines(spark, args, "job_log_lines", read_log_files)
    s = run_stats(logs)
    line = F.concat_ws(" ", "log_file", "task_ms", "io_bytes", F.coalesce(F.col("wall_s").cast("string"), F.lit("-")))
    write_report(s, args.output, line, ["log_file"], True)


COMMANDS = {
    "top-words": (run_top_words, "most frequent word or words, ties kept (word<TAB>n)"),
    "word-lengths": (run_word_lengths, "word occurrences per length (word_len<TAB>n)"),
    "daily-range": (run_daily_range, "daily highest and lowest price per instrument (day symbol max min)"),
    "candles": (run_candles, "OHLC candles written per instrument"),
    "correlation": (run_correlation, "pair return correlations of candle files (s1,s2<TAB>r)"),
    "lagged": (run_lagged, "lead-lag correlation grid (s1 s2 width shift r)"),
    "log-stats": (run_log_stats, "task time, storage bytes and wall time per job log"),
}


def parser() -> argparse.ArgumentParser:
    """Argument parser with one sub-command per job and the shared ``candle.*`` options."""
    p = argparse.ArgumentParser(prog="tickloom", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name, (_, help_text) in COMMANDS.items():
        c = sub.add_parser(name, help=help_text)
        src = c.add_mutually_exclusive_group(required=True)
        src.add_argument("--input", help="folder or glob of raw input files")
        src.add_argument("--tables", help="folder of stored Parquet tables")
        c.add_argument("--output", required=True)
        c.add_argument("--width", "--candle.width", dest="width", type=int, default=300_000, help="candle width, ms")
        securities = ["--securities", "--candle.securities", "--candles.securities"]
        c.add_argument(*securities, dest="securities", default=".*", help="symbol regex")
        c.add_argument("--date-from", "--candle.date.from", dest="date_from", default=None, help="yyyyMMdd")
        c.add_argument("--date-to", "--candle.date.to", dest="date_to", default=None, help="yyyyMMdd")
        default_from = "1000" if name in ("candles", "correlation") else None
        default_to = "1800" if name in ("candles", "correlation") else None
        c.add_argument("--time-from", "--candle.time.from", dest="time_from", default=default_from, help="HHmm")
        c.add_argument("--time-to", "--candle.time.to", dest="time_to", default=default_to, help="HHmm")
        c.add_argument("--widths", "--candle.widths", dest="widths", default="5,10", help="seconds, comma-separated")
        c.add_argument("--shifts", "--candle.shifts", dest="shifts", default="0,1,2", help="whole candles")
        c.add_argument("--rule", choices=["ceil", "floor", "half_open"], default="ceil")
        c.add_argument("--sep", default=",", help="candle file separator")
        c.add_argument("--utf16", action="store_true", help="count word length in UTF-16 units")
        c.add_argument("--reducers", type=int, default=None, help="shuffle parallelism (spark.sql.shuffle.partitions)")
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one command in the current (or a new) Spark session."""
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tickloom-{args.command}").getOrCreate()
    if args.reducers:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.reducers))
    COMMANDS[args.command][0](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
