"""Incremental lead-lag correlations over a growing close table.

The close table (width, symbol, bucket, close; partitioned by day) only ever
gains buckets or changes closes.  A day summary table keeps, per (width,
shift, pair, day), the partial moments of the return steps that end on that
day and the day's last aligned row.  A changed close also completes pairs up to the
longest lag before it.  So when closes change from some moment on, ``d0`` is
the day one lag reach earlier, and only summaries of days ``>= d0`` are
recomputed: the aligned series from ``d0`` is rebuilt, its first step takes its predecessor from the stored last
row of the pair's latest earlier day, and the new day summaries replace the
old ones.  Coefficients are merged from the day summaries, so a batch of new
trades costs work proportional to the days it touches and after, not to the
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.moments import DAY_MS
from tickloom.operators.correlation import merge_moments, partial_moments, pearson_from_moments
from tickloom.operators.pairs import align_pairs_lagged
from tickloom.operators.returns import pair_returns
from tickloom.session import cut_lineage
from tickloom.streaming.io import path_exists

KEYS = ["width_ms", "shift", "symbol1", "symbol2"]
SUMMARY_DDL = (
    "width_ms long, shift int, symbol1 string, symbol2 string, n long, mean1 double, mean2 double, "
    "m2_1 double, m2_2 double, c12 double, last_t long, last_close1 double, last_close2 double, day long"
)
CLOSES_DDL = "width_ms long, symbol string, bucket_ms long, close double, day long"


def update_day_summaries(
    spark: SparkSession, closes_table: str, summary_table: str, changed_from: int, shifts: list[int]
) -> None:
    """Recompute the day summaries that closes changed at or after ``changed_from`` (ms) can touch."""
    reach = max(abs(k) for k in shifts) if shifts else 0
    closes = spark.read.schema(CLOSES_DDL).parquet(closes_table)
    max_width = closes.agg(F.max("width_ms")).scalar()
    from_day = F.floor((F.lit(changed_from) - F.lit(reach) * max_width) / F.lit(DAY_MS))
    start = from_day * F.lit(DAY_MS)
    recent = closes.where(F.col("bucket_ms") >= start - F.lit(reach) * max_width)
    aligned = align_pairs_lagged(recent.drop("day"), shifts).where(F.col("t") >= start)

    before = None
    if path_exists(spark, summary_table):
        older = spark.read.schema(SUMMARY_DDL).parquet(summary_table).where(F.col("day") < from_day)
        latest = Window.partitionBy(*KEYS).orderBy(F.col("day").desc())
        before = (
            older.withColumn("_rk", F.row_number().over(latest))
            .where(F.col("_rk") == 1)
            .select(*KEYS, F.col("last_t").alias("t"), F.col("last_close1").alias("close1"), F.col("last_close2").alias("close2"))
        )

    steps = pair_returns(aligned, KEYS, before=before).withColumn("day", F.floor(F.col("t") / F.lit(DAY_MS)).cast("long"))
    moments = partial_moments(steps, [*KEYS, "day"])
    last_rows = aligned.withColumn("day", F.floor(F.col("t") / F.lit(DAY_MS)).cast("long")).groupBy(*KEYS, "day").agg(
        F.max("t").alias("last_t"),
        F.max_by("close1", "t").alias("last_close1"),
        F.max_by("close2", "t").alias("last_close2"),
    )
    summaries = last_rows.join(moments, [*KEYS, "day"], "left").select(
        *KEYS,
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean1",
        "mean2",
        "m2_1",
        "m2_2",
        "c12",
        "last_t",
        "last_close1",
        "last_close2",
        "day",
    )
    # The summaries read the table they replace, so they are materialised first.
    summaries = cut_lineage(summaries)
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(
        summary_table
    )


def correlations_from_summaries(spark: SparkSession, summary_table: str, min_returns: int = 2) -> DataFrame:
    """``symbol1, symbol2, width_s, shift, corr, n_returns`` merged from all day summaries."""
    s = spark.read.schema(SUMMARY_DDL).parquet(summary_table)
    corr = pearson_from_moments(merge_moments(s, KEYS), KEYS, min_returns)
    return corr.select(
        "symbol1", "symbol2", (F.col("width_ms") / 1000).cast("int").alias("width_s"), "shift", "corr", "n_returns"
    )
