"""Text sinks: per-instrument candle files and ordered reports.

A rerun replaces the earlier output.  Rows are computed and stored in the
checkpoint folder before the earlier output is touched, so a run that fails
while computing leaves it as it was.
Numbers are written with Spark's double-to-text conversion, which reads back
as exactly the same double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import cut_lineage

CANDLE_FIELDS = ["symbol", "moment", "open", "high", "low", "close"]


def candle_line(df: DataFrame) -> Column:
    """``symbol,moment,open,high,low,close`` as one text column."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in CANDLE_FIELDS])


def write_candle_files(candles: DataFrame, path: str) -> None:
    """One folder per instrument (``_part=<symbol>/``) of headerless candle lines.

    Rows are range-partitioned on (symbol, moment) and sorted within each
    partition, so an instrument with a long history is spread over several
    files whose name order is moment order, instead of one task writing all
    of it.
    """
    # Range partitioning samples its input first; the candles are checkpointed
    # so the sample reads them instead of recomputing them from the trades.
    candles = cut_lineage(candles)
    lines = candles.select(F.col("symbol").alias("_part"), "symbol", "moment", candle_line(candles).alias("value"))
    (
        lines.repartitionByRange("_part", "moment")
        .sortWithinPartitions("_part", "moment")
        .select("_part", "value")
        .write.mode("overwrite")
        .partitionBy("_part")
        .text(path)
    )


def read_candle_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read written candle files back as ``symbol, moment, line`` (folder names are not parsed)."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    f = F.split("value", ",", -1)
    return raw.select(F.get(f, 0).alias("symbol"), F.get(f, 1).alias("moment"), F.col("value").alias("line"))


def write_report(df: DataFrame, path: str, line: Column, order: list, single_file: bool = False) -> DataFrame:
    """Write ``line`` for every row in a total order; return the rows in that order without computing them again.

    The rows are range-partitioned by ``order`` and sorted by many tasks, so
    the part files, read in name order, are one ordered report.  With
    ``single_file`` the sorted parts are stored first, and one task appends
    them to each other in order; it holds no more than a few rows at a time.
    """
    rows = cut_lineage(df).orderBy(*order)
    if single_file:
        rows = cut_lineage(rows)
    out = rows.select(line.alias("value"))
    (out.coalesce(1) if single_file else out).write.mode("overwrite").text(path)
    return rows


def gathered_by(df: DataFrame, column: str) -> DataFrame:
    """``df`` with equal values of ``column`` in as few tasks as their size allows.

    For writes partitioned by ``column``: a day then gets a few files instead
    of one per task.  Adaptive execution splits values too large for a task.
    """
    return df.hint("rebalance", F.col(column))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written report (row order is not guaranteed; sort by the report's key)."""
    return spark.read.text(path)
