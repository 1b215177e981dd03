"""Properties that tie jobs to each other and to the data, beyond single expected outputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.helpers import assert_frames_match
from tickloom.operators.correlation import pearson
from tickloom.operators.pairs import align_pairs, align_pairs_lagged
from tickloom.operators.returns import pair_returns
from tickloom.plans import candle_tables, candles, ticks
from tickloom.sources.candle_files import read_candle_files


def test_trades_to_candle_files_to_correlations_round_trip(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "files")
    candle_tables.export_candle_files(spark, base, output=out).count()
    from_files = candles.correlations_from_candles(read_candle_files(spark, out))
    one_plan = ticks.candle_correlations_from_ticks(spark, base)
    assert_frames_match(from_files.toPandas(), one_plan.toPandas(), ["symbol1", "symbol2"], tol=1e-9)


def test_shift_zero_equals_plain_pair_correlation(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    closes = ticks._closes(spark, base, [300], ("1000", "1800"))
    keys = ["width_ms", "shift", "symbol1", "symbol2"]
    lagged = pearson(pair_returns(align_pairs_lagged(closes, [-1, 0, 1]), keys), keys).where("shift = 0")
    plain = pearson(pair_returns(align_pairs(closes.drop("width_ms")), ["symbol1", "symbol2"]), ["symbol1", "symbol2"])
    assert_frames_match(
        lagged.select("symbol1", "symbol2", "corr", "n_returns").toPandas(), plain.toPandas(), ["symbol1", "symbol2"]
    )


def test_swapping_symbol_names_negates_the_shift(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    closes = ticks._closes(spark, base, [300], None)
    # Rename two instruments so that their binary order flips.
    busiest = closes.groupBy("symbol").count().orderBy(F.col("count").desc(), "symbol").limit(2).collect()
    a, b = sorted(r["symbol"] for r in busiest)
    swapped = closes.withColumn(
        "symbol", F.when(F.col("symbol") == a, F.lit("zz" + b)).when(F.col("symbol") == b, F.lit("zz" + a)).otherwise(F.col("symbol"))
    )
    keys = ["width_ms", "shift", "symbol1", "symbol2"]

    def pair(df, s1, s2):
        g = pearson(pair_returns(align_pairs_lagged(df, [-2, -1, 0, 1, 2]), keys), keys)
        return {r["shift"]: r["corr"] for r in g.where((F.col("symbol1") == s1) & (F.col("symbol2") == s2)).collect()}

    before = pair(closes, a, b)
    after = pair(swapped, "zz" + a, "zz" + b)
    assert before and set(after) == {-k for k in before}
    assert all(abs(after[-k] - v) < 1e-12 for k, v in before.items())


def test_candles_are_consistent(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    c = ticks.multi_width_candles(spark, base)
    bad = c.where(
        (F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close"))
    ).count()
    assert bad == 0
    # Every width covers the same deals.
    per_width = {r["width_ms"]: r["deals"] for r in c.groupBy("width_ms").agg(F.sum("deals").alias("deals")).collect()}
    assert len(set(per_width.values())) == 1


def test_results_do_not_depend_on_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = ticks.best_lead_lag(spark, base).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = ticks.best_lead_lag(spark, base).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_frames_match(a, b, ["symbol1", "symbol2", "width_s"], tol=1e-9)
