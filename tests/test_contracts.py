"""Continuous series of futures contracts on a few made-up candles."""

from __future__ import annotations

import pytest

from tests.conftest import write_table
from tickloom.plans.contracts import continuous_contract_series


def candle(symbol, day, hhmm, close, volume=1, delivery=1, tail="00000"):
    return symbol, f"202503{day:02d}{hhmm}{tail}", delivery, close, close, close, close, volume


def series_of(spark, folder, rows):
    write_table(spark, folder, "contract_bars", rows)
    got = continuous_contract_series(spark, str(folder), f"{folder}/out").orderBy("family", "moment").collect()
    return [(r.family, r.moment[6:12], r.contract, r.close, pytest.approx(r.adj_close)) for r in got]


def test_rolls_scale_earlier_prices_and_are_never_undone(spark, tmp_path):
    rows = [
        candle("ABCZ5", 3, "1000", 10.0, 9),
        candle("ABCF6", 3, "1000", 20.0, 1),
        candle("ABCZ5", 3, "1005", 11.0, 9),
        candle("ABCF6", 4, "1000", 24.0, 9),
        candle("ABCZ5", 5, "1000", 12.0, 99),
        candle("ABCF6", 5, "1010", 26.0, None),
        # Never traded beside the contract before it, so its ratio is 1.
        candle("ABCG6", 6, "1000", 50.0, 5),
    ]
    assert series_of(spark, tmp_path, rows) == [
        ("ABC", "031000", "ABCZ5", 10.0, 20.0),
        ("ABC", "031005", "ABCZ5", 11.0, 22.0),
        ("ABC", "041000", "ABCF6", 24.0, 24.0),
        ("ABC", "051010", "ABCF6", 26.0, 26.0),
        ("ABC", "061000", "ABCG6", 50.0, 50.0),
    ]


def test_ties_go_to_the_earlier_contract_and_last_usable_deliveries_count(spark, tmp_path):
    rows = [
        candle("ABCDM5", 3, "1000", 2.0, 5),
        candle("ABCDM5", 3, "1000", 3.0, 5, delivery=2),
        candle("ABCDM5", 3, "1000", 3.0, 5, delivery=2),
        candle("ABCDM5", 3, "1000", 0.0, 5, delivery=3),
        candle("ABCDN5", 3, "1000", 4.0, 5),
    ]
    assert series_of(spark, tmp_path, rows) == [("ABCD", "031000", "ABCDM5", 3.0, 3.0)]


def test_unusable_rows_are_listed_with_a_reason(spark, tmp_path):
    rows = [
        candle("ABCM5", 3, "1000", None),
        candle("ABCM5", 3, "1001", 1.0),
        candle("ABCM5", 3, "1005", 1.0, tail="00001"),
        candle("ABCM5", 3, "2505", 1.0),
        candle("ABCM5", 3, "1005", 1.0, tail="0"),
        candle("ABCM5", 3, "1010", float("nan")),
        candle("ABCM5", 3, "1010", float("inf")),
        candle("ABCM5", 3, "1010", -1.0),
    ]
    assert series_of(spark, tmp_path, rows) == []
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").groupBy("reason").count().collect()
    assert dict(map(tuple, rejects)) == {
        "malformed moment": 2,
        "moment off the five-minute grid": 2,
        "no close": 1,
        "close not finite": 2,
        "close not above zero": 1,
    }


def test_no_candles_make_an_empty_series(spark, tmp_path):
    assert series_of(spark, tmp_path, []) == []
