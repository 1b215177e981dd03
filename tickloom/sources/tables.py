"""Explicit schemas and readers for the stored tables.

Tables are read with a fixed schema, never inferred, so a drifting file fails
loudly instead of silently changing types.  Only the columns a query selects
are read: Parquet column pruning and filter pushdown come from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("moment", T.StringType()),
        T.StructField("deal_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.IntegerType()),
        T.StructField("open_pos", T.IntegerType()),
        T.StructField("direction", T.StringType()),
    ]
)

TICK_LINES_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CANDLE_BARS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("moment", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
    ]
)

CONTRACT_BARS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("moment", T.StringType()),
        T.StructField("delivery", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

BROKER_FILLS_SCHEMA = T.StructType(
    [
        T.StructField("fill_id", T.LongType()),
        T.StructField("deal_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("moment", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.IntegerType()),
    ]
)

CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

JOB_LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "ticks": TICKS_SCHEMA,
    "tick_lines": TICK_LINES_SCHEMA,
    "candle_bars": CANDLE_BARS_SCHEMA,
    "contract_bars": CONTRACT_BARS_SCHEMA,
    "broker_fills": BROKER_FILLS_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "job_log_lines": JOB_LOG_LINES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Path of the stored table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table from the folder ``base`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_ticks(spark: SparkSession, base: str) -> DataFrame:
    """The ``ticks`` table of ``base``."""
    return read_table(spark, base, "ticks")


def read_tick_lines(spark: SparkSession, base: str) -> DataFrame:
    """The ``tick_lines`` table of ``base``."""
    return read_table(spark, base, "tick_lines")


def read_candle_bars(spark: SparkSession, base: str) -> DataFrame:
    """The ``candle_bars`` table of ``base``."""
    return read_table(spark, base, "candle_bars")


def read_contract_bars(spark: SparkSession, base: str) -> DataFrame:
    """The ``contract_bars`` table of ``base``."""
    return read_table(spark, base, "contract_bars")


def read_corpus_lines(spark: SparkSession, base: str) -> DataFrame:
    """The ``corpus_lines`` table of ``base``."""
    return read_table(spark, base, "corpus_lines")


def read_job_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """The ``job_log_lines`` table of ``base``."""
    return read_table(spark, base, "job_log_lines")
