"""Pair moments from cells of closes against the row-by-row pair series."""

from __future__ import annotations

import random

import pytest

from tests.helpers import assert_frames_match
from tickloom.functions.moments import DAY_MS
from tickloom.operators.correlation import return_moments
from tickloom.operators.pair_moments import PAIR_KEYS, pair_moments, pair_steps
from tickloom.operators.pairs import align_pairs, align_pairs_lagged
from tickloom.operators.returns import pair_returns, previous_row

SHIFTS = [-2, -1, 0, 1, 2]
COLUMNS = "width_ms long, symbol string, bucket_ms long, close double"


def closes_over_midnights(spark):
    """Sparse series around midnights, with zero closes, a constant price and one that doubles at every step."""
    rng = random.Random(4)
    rows = []
    for width in (60_000, 7 * 60_000):
        for symbol in ("A", "B", "a", "É", "ZZ", "flat", "doubles"):
            price = 1.0
            for day in (0, 1, 3):
                for step in range(-6, 7):
                    if symbol in ("flat", "doubles") or rng.random() < 0.7:
                        price = {"flat": 5.0, "doubles": price * 2}.get(symbol, rng.choice([0.0, 1.0, 2.5, 3.0, 7.25]))
                        rows.append((width, symbol, 20_000 * DAY_MS + day * DAY_MS + step * width, price))
    return spark.createDataFrame(rows, COLUMNS)


@pytest.mark.parametrize("blocks", [1, 3])
def test_equal_to_the_pair_series(spark, blocks):
    closes = closes_over_midnights(spark)
    expected = return_moments(pair_returns(align_pairs_lagged(closes, SHIFTS), PAIR_KEYS), PAIR_KEYS).toPandas()
    found = pair_moments(closes, SHIFTS, blocks=blocks).select(*expected.columns).toPandas()
    assert len(expected) > 100
    assert_frames_match(found, expected, PAIR_KEYS, tol=1e-12)
    # A series without variance must not get a tiny one from rounding.
    assert (found.loc[found.symbol2 == "flat", "var2"] == 0).all()
    every_moment = found[(found.symbol1 == "doubles") & (found.symbol2 == "flat") & (found["shift"] == 0)]
    assert len(every_moment) == 2 and (every_moment.var1 == 0).all() and (every_moment.mean1 == 1).all()


def test_returns_within_a_day(spark):
    closes = closes_over_midnights(spark)
    keys = ["day", *PAIR_KEYS]
    aligned = align_pairs_lagged(closes, [0]).selectExpr("*", f"floor(t / {DAY_MS}) AS day")
    expected = return_moments(pair_returns(aligned, keys, within_day=True), keys).toPandas()
    found = pair_moments(closes, [0], within_day=True).select(*expected.columns).toPandas()
    assert_frames_match(found, expected, keys, tol=1e-12)


def test_no_closes_and_no_partner(spark):
    assert pair_moments(spark.createDataFrame([], COLUMNS), SHIFTS).count() == 0
    alone = spark.createDataFrame([(60_000, "A", 0, 1.0), (60_000, None, 0, 1.0), (60_000, "A", 60_000, 2.0)], COLUMNS)
    assert pair_moments(alone, SHIFTS).count() == 0


@pytest.mark.parametrize("blocks", [1, 3])
def test_steps_equal_those_of_the_pair_series(spark, blocks):
    closes = closes_over_midnights(spark).where("width_ms = 60000").withColumnRenamed("bucket_ms", "t")
    keys = ["symbol1", "symbol2"]
    series = previous_row(align_pairs(closes, t="t"), keys, "t", ["close1", "close2"]).where("prev_t is not null")
    names = {"prev_t": "before_t", "prev_close1": "before1", "prev_close2": "before2"}
    found = pair_steps(closes, blocks=blocks).toPandas()
    expected = series.withColumnsRenamed(names).select(*found.columns).toPandas()
    assert len(expected) > 300 and (expected.t // DAY_MS != expected.before_t // DAY_MS).any()
    assert_frames_match(found, expected, [*keys, "t"], tol=0)
    assert pair_steps(closes.limit(0)).count() == 0
