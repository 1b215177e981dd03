"""Jobs over candles of dated futures contracts (the ``contract_bars`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.moments import format_moment, moment_ms
from tickloom.functions.numbers import is_finite
from tickloom.operators.contracts import continuous_series, family_quotes
from tickloom.session import run_folder, scratch_folder
from tickloom.sources.tables import read_contract_bars

FIVE_MIN = 300_000


def checked_contract_bars(bars: DataFrame) -> DataFrame:
    """``bars`` with ``t`` and ``reason``, the first rule that a row breaks; null for a usable row."""
    t = F.col("t")
    reason = (
        F.when(t.isNull(), "malformed moment")
        .when(F.pmod(t, F.lit(FIVE_MIN)) != 0, "moment off the five-minute grid")
        .when(F.col("close").isNull(), "no close")
        .when(~is_finite("close"), "close not finite")
        .when(F.col("close") <= 0, "close not above zero")
    )
    return bars.withColumn("t", moment_ms("moment")).withColumn("reason", reason)


def continuous_contract_series(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Whole job: delivered candles of dated contracts → one continuous, roll-adjusted price series per family.

    Writes ``<output>/rejects`` (each unusable row with its reason) and ``<output>/series``, and returns the latter read
    back: ``family, moment, contract, close, adj_close``.  Of a candle delivered more than once the last usable delivery
    counts.  A rerun replaces both.
    """
    out = output or run_folder(spark, "continuous_contract_series")
    checked = checked_contract_bars(read_contract_bars(spark, base))
    checked.where("reason is not null").drop("t").write.mode("overwrite").parquet(f"{out}/rejects")
    with scratch_folder(spark, "contract_quotes") as folder:
        quotes = family_quotes(checked.where("reason is null"))
        quotes.write.parquet(folder)
        series = continuous_series(spark.read.schema(quotes.schema).parquet(folder)).select(
            "family", format_moment("t").alias("moment"), F.col("symbol").alias("contract"), "close", "adj_close"
        )
        series.write.mode("overwrite").parquet(f"{out}/series")
    return spark.read.schema(series.schema).parquet(f"{out}/series")
