"""Physical plan shapes: what Spark is asked to do, independent of the data."""

from __future__ import annotations

import os

import pytest

from tickloom.plans import candles, logs, text, ticks, trade_lines
from tickloom.plans.candle_tables import _day_candles

LAZY_JOBS = {
    **{n: getattr(ticks, n) for n in (
        "session_candles", "candles_for_symbol_pattern", "candles_midnight_grid", "multi_width_candles",
        "daily_range", "daily_candles", "candles_by_time_order", "close_series", "candle_correlations_from_ticks",
        "daily_pair_correlations", "best_lead_lag", "top_pairs_per_width", "lagged_return_regression",
        "approx_price_quantiles", "trade_counts_by_symbol_day", "distinct_deals", "symbol_code_anomalies",
        "late_deal_report",
    )},
    **{n: getattr(trade_lines, n) for n in (
        "candles_for_date_range", "candle_rule_differences", "lagged_correlations_for_prefix",
        "trade_line_rejects", "trade_line_file_summary", "repeated_deal_lines",
    )},
    **{n: getattr(candles, n) for n in (
        "load_candle_files", "candle_bar_checks", "candle_coverage", "daily_range_from_candles",
        "aligned_close_pairs", "pair_return_series", "pair_shared_buckets", "lagged_correlations_from_candles",
    )},
    **{n: getattr(text, n) for n in (
        "word_counts", "word_length_histogram_utf16", "top_words_per_file", "text_file_profile",
        "approx_top_words", "approx_distinct_words",
    )},
    **{n: getattr(logs, n) for n in (
        "job_log_stats", "job_log_counters", "job_throughput", "run_status", "reducer_sweep_summary",
    )},
}


#: These compute pair returns inside cells of closes; all other jobs stay in the JVM.
PAIR_MOMENT_JOBS = {
    "candle_correlations_from_ticks", "daily_pair_correlations", "best_lead_lag", "top_pairs_per_width",
    "lagged_return_regression", "lagged_correlations_for_prefix", "lagged_correlations_from_candles",
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_row_python_and_no_cartesian_product(spark, base, name):
    plan = plan_of(LAZY_JOBS[name](spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name != "approx_top_words":
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan
    # The return series takes steps within days and steps between them from two passes over the cells.
    cells = 2 if name == "pair_return_series" else int(name in PAIR_MOMENT_JOBS)
    assert plan.count("FlatMapGroupsInArrow") == cells


def test_candles_shuffle_once_and_aggregate_partially(spark, base):
    plan = plan_of(ticks.session_candles(spark, base))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min_by" in plan and "partial_max_by" in plan
    assert "ReadSchema: struct<symbol:string,moment:string,deal_id:bigint,price:double>" in plan


def test_day_range_reaches_the_scan(spark, base):
    plan = plan_of(_day_candles(spark, base, ["20250310", "20250311"]))
    assert "GreaterThanOrEqual(moment,20250310)" in plan
    assert "LessThan(moment,20250311:)" in plan


def test_tied_top_words_stay_spread_over_tasks(spark, base):
    plan = plan_of(text.top_words_of(spark.read.parquet(f"{base}/corpus_lines.parquet")))
    assert "Window" not in plan and "BroadcastHashJoin" in plan
    # Only the largest count of each task meets in one.
    assert plan.count("Exchange SinglePartition") == plan.count("partial_max") == 1


def test_lag_grid_is_one_plan(spark, base):
    # Every width and shift share one scan, and closes are shuffled instead of joined pair rows.
    plan = plan_of(ticks.best_lead_lag(spark, base))
    assert plan.count("Window [lag(") >= 1
    assert "Expand" not in plan
    assert plan.count("Scan parquet") == 1 and "Join" not in plan
