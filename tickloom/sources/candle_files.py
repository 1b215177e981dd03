"""Reading candle files and checking them before any statistic runs.

Candle files hold headerless lines ``symbol,moment,open,high,low,close``.
:func:`validated_candles` is the single gate: one row per (symbol, moment),
typed, and the job fails — lazily, inside the plan, with no extra pass — on a
missing close, a malformed moment or two different rows for one candle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions.moments import moment_ms, moment_ms_of_day

CANDLE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("moment", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
    ]
)

PRICES = ["open", "high", "low", "close"]


def read_candle_files(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Scan a folder of candle files (plain or compressed) with an explicit schema.

    ``FAILFAST`` stops on unparsable numbers; short rows and empty closes come
    through as nulls and are caught by :func:`validated_candles`.  Blank lines
    are skipped by the CSV reader.
    """
    return (
        spark.read.schema(CANDLE_FILE_SCHEMA)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def require_closes(bars: DataFrame) -> None:
    """Raise ``ValueError`` if any candle lacks its close; reads one column, which file statistics mostly skip."""
    if not bars.where(F.col("close").isNull()).select("close").isEmpty():
        raise ValueError("candle without close")


def validated_candles(bars: DataFrame) -> DataFrame:
    """One row per (symbol, moment) with ``ts_day`` and ``ms_of_day``; fails on unusable input.

    Exact repeats collapse into one row.  Any (symbol, moment) with a null
    close, a moment that is not a valid 17-digit ``yyyyMMddHHmmssSSS`` or two
    rows that differ raises an error when the plan runs.
    """
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count("close").alias("_closes")]
    for c in PRICES:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    g = bars.groupBy("symbol", "moment").agg(*aggs)
    conflict = F.lit(False)
    for c in PRICES:
        conflict = conflict | (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (
            (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("_rows"))
        )
    ms = moment_ms("moment")
    moment = F.coalesce("moment", F.lit("null"))
    # As a filter over the aggregates the check runs whatever columns are read later.
    usable = (
        F.when(F.col("_closes") < F.col("_rows"), F.raise_error(F.concat(F.lit("candle without close: "), F.coalesce("symbol", F.lit("null")), F.lit(" "), moment)))
        .when(ms.isNull(), F.raise_error(F.concat(F.lit("malformed candle moment: "), moment)))
        .when(conflict, F.raise_error(F.concat(F.lit("conflicting candle rows: "), F.coalesce("symbol", F.lit("null")), F.lit(" "), moment)))
        .otherwise(F.lit(True))
    )
    return g.where(usable.cast("boolean")).select(
        "symbol",
        "moment",
        F.col("_max_open").alias("open"),
        F.col("_max_high").alias("high"),
        F.col("_max_low").alias("low"),
        F.col("_max_close").cast("double").alias("close"),
        F.substring("moment", 1, 8).alias("ts_day"),
        moment_ms_of_day("moment").alias("ms_of_day"),
    )
