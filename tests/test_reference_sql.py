"""Every job that has reference SQL returns exactly what that SQL returns.

The SQL is DuckDB over the stored tables; the comparison is keyed, with a
relative tolerance for floating-point aggregates.  Runs on the 0.01 scale
tables and on the small copy with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import duck
from tests.helpers import assert_frames_match
from tickloom.plans import reference_sql, reference_sql_names

MODULES = [
    importlib.import_module(m)
    for m in (
        "tickloom.plans.ticks",
        "tickloom.plans.trade_lines",
        "tickloom.plans.candles",
        "tickloom.plans.candle_tables",
        "tickloom.plans.contracts",
        "tickloom.plans.text",
        "tickloom.plans.logs",
        "tickloom.streaming.alerts",
        "tickloom.streaming.fills",
        "tickloom.streaming.jobs",
    )
]

# Result key of every job with reference SQL (the columns that identify a row).
KEYS = {
    "aligned_close_pairs": ["symbol1", "symbol2", "moment"],
    "asynchronous_pair_correlations": ["symbol1", "symbol2"],
    "best_lead_lag": ["symbol1", "symbol2", "width_s"],
    "candle_bar_checks": ["symbol", "moment", "check"],
    "candle_correlations_from_ticks": ["symbol1", "symbol2"],
    "candle_coverage": ["day", "symbol"],
    "candle_rule_differences": ["symbol", "moment"],
    "candles_by_time_order": ["symbol", "moment"],
    "candles_ceil_rule": ["symbol", "moment"],
    "candles_floor_rule": ["symbol", "moment"],
    "candles_for_date_range": ["symbol", "moment"],
    "candles_for_symbol_pattern": ["symbol", "moment"],
    "candles_from_loaded_trades": ["symbol", "moment"],
    "candles_midnight_grid": ["symbol", "moment"],
    "close_series": ["width_s", "symbol", "moment"],
    "characteristic_words_per_file": ["file_name", "rank"],
    "continuous_contract_series": ["family", "moment"],
    "daily_candles": ["day", "symbol"],
    "daily_pair_correlations": ["day", "symbol1", "symbol2"],
    "daily_price_report": ["day", "symbol"],
    "daily_range": ["day", "symbol"],
    "daily_range_from_candles": ["day", "symbol"],
    "daily_volume_report": ["day", "symbol"],
    "distinct_deals": ["deal_id"],
    "job_log_counters": ["log_file", "job", "name"],
    "job_log_stats": ["log_file"],
    "job_throughput": ["log_file"],
    "lagged_correlations": ["symbol1", "symbol2", "width_s", "shift"],
    "lagged_correlations_for_prefix": ["symbol1", "symbol2", "width_s", "shift"],
    "lagged_correlations_from_candles": ["symbol1", "symbol2", "width_s", "shift"],
    "lagged_return_regression": ["symbol1", "symbol2"],
    "last_price_spreads": ["day", "symbol", "other_symbol"],
    "late_deal_report": ["day", "symbol"],
    "load_candle_files": ["symbol", "moment"],
    "load_trade_lines": ["deal_id"],
    "most_frequent_words": ["word"],
    "multi_width_candles": ["width_ms", "symbol", "moment"],
    "pair_correlations": ["symbol1", "symbol2"],
    "pair_correlations_for_date_range": ["symbol1", "symbol2"],
    "pair_return_series": ["symbol1", "symbol2", "moment"],
    "pair_shared_buckets": ["symbol1", "symbol2"],
    "reducer_sweep_summary": ["nodes", "reducers"],
    "repeated_deal_lines": ["deal_id"],
    "rolling_pair_correlations": ["day", "symbol1", "symbol2"],
    "run_status": ["log_file"],
    "session_candles": ["symbol", "moment"],
    "silent_instrument_alerts": ["symbol", "last_moment"],
    "streaming_fill_matching": ["fill_id"],
    "symbol_code_anomalies": ["symbol"],
    "text_file_profile": ["file_name"],
    "top_pairs_per_width": ["width_s", "shift", "rank"],
    "top_words_per_file": ["file_name", "word"],
    "trade_counts_by_symbol_day": ["day", "symbol"],
    "trade_line_file_summary": ["src_file"],
    "trade_line_rejects": ["src_file", "line_no"],
    "trading_bursts": ["symbol", "first_moment"],
    "volume_subtotals": ["day", "board", "symbol"],
    "word_counts": ["word"],
    "word_length_histogram": ["word_len"],
    "word_length_histogram_utf16": ["word_len"],
    "export_candle_files": ["symbol", "moment"],
    "incremental_candles_by_day": ["symbol", "moment"],
    "streaming_session_candles": ["symbol", "moment"],
    "streaming_daily_range": ["day", "symbol"],
    "streaming_trade_ingest": ["deal_id"],
    "streaming_trade_quarantine": ["src_file", "line_no"],
    "streaming_job_log_stats": ["log_file"],
    "streaming_lagged_correlations": ["symbol1", "symbol2", "width_s", "shift"],
    "streaming_word_counts": ["word"],
}


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    got = job(name)(spark, base).toPandas()
    exp = duck(base).execute(reference_sql(name)).df()
    assert_frames_match(got, exp, KEYS[name])
