"""Last known rows, bursts and the strongest forest against plain loops over small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import write_table
from tickloom.functions.moments import DAY_MS
from tickloom.operators.bursts import bursts
from tickloom.operators.graph import strongest_forest
from tickloom.operators.last_known import compare_with_last_known
from tickloom.plans import candles, ticks


@pytest.mark.parametrize("within_day", [False, True])
@pytest.mark.parametrize("slice_rows", [3, 1000])
def test_every_slicing_finds_the_last_known_row(spark, slice_rows, within_day):
    rng = random.Random(5)
    # "A" has most rows, "D" a single early one; days 2 and 3 are empty.
    moments = {
        symbol: {day * DAY_MS + rng.randrange(24) * 3_600_000 for day in days for _ in range(n)}
        for symbol, n, days in (("A", 40, (0, 1, 4)), ("B", 3, (0, 4)), ("b", 2, (1,)), ("D", 1, (0,)))
    }
    rows = [(symbol, t, float(t % 97)) for symbol, ts in moments.items() for t in ts]

    def compared(row, last):
        return row["code"] != last["code"], {"n": np.ones(len(row["t"])), "total": last["value"], "oldest": row["t"] - last["t"]}

    rules = {"n": "sum", "total": "sum", "oldest": "max"}
    df = spark.createDataFrame(rows, "symbol string, t long, value double")
    found = compare_with_last_known(df, compared, rules, within_day, slice_rows).collect()
    expected = {}
    for symbol, t, _ in rows:
        for other in moments.keys() - {symbol}:
            earlier = [u for u in moments[other] if u <= t and (not within_day or u // DAY_MS == t // DAY_MS)]
            if earlier:
                n, total, oldest = expected.get((t // DAY_MS, symbol, other), (0, 0, 0))
                expected[t // DAY_MS, symbol, other] = n + 1, total + max(earlier) % 97, max(oldest, t - max(earlier))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_bursts_end_after_the_gap_and_run_over_hours_and_midnight(spark):
    steps = [0, 60_000, 60_000, 60_001, 1, 0]
    start = 20_001 * DAY_MS - 90_000
    moments = [start + sum(steps[: i + 1]) for i in range(len(steps))]
    rows = [("A", t, 1) for t in moments] + [("A", 20_005 * DAY_MS, 1), ("B", start, 1)]
    random.Random(1).shuffle(rows)
    found = bursts(spark.createDataFrame(rows, "symbol string, ts_ms long, deals int"), 60_000, ["deals"]).collect()
    assert sorted(map(tuple, found)) == [
        ("A", start, start + 120_000, 3),
        ("A", start + 180_001, start + 180_002, 3),
        ("A", 20_005 * DAY_MS, 20_005 * DAY_MS, 1),
        ("B", start, start, 1),
    ]


def test_strongest_forest_with_ties(spark):
    rng = random.Random(2)
    nodes = [f"n{i}" for i in range(12)]
    # Few different weights, so most links tie; x and y are a group of their own.
    links = [(rng.randrange(3), a, b) for i, a in enumerate(nodes) for b in nodes[i + 1 :] if rng.random() < 0.6] + [(1, "x", "y")]
    root = {n: n for link in links for n in link[1:]}

    def find(n):
        return n if root[n] == n else find(root[n])

    expected = set()
    for weight, a, b in sorted(links):
        if find(a) != find(b):
            root[find(a)] = find(b)
            expected.add((weight, a, b))
    df = spark.createDataFrame(links, "weight int, src string, dst string")
    assert set(map(tuple, strongest_forest(df, ["weight", "src", "dst"]).collect())) == expected
    assert strongest_forest(df.limit(0), ["weight", "src", "dst"]).count() == 0


def test_spanning_tree_of_candle_correlations(spark, data_root):
    base = f"{data_root}/sf0.01"
    links = candles._candle_correlations(spark, base, 20).toPandas()
    tree = candles.correlation_spanning_tree(spark, base).toPandas()
    joined = {symbol: {symbol} for symbol in {*links.symbol1, *links.symbol2}}
    expected = []
    for link in sorted(links.itertuples(), key=lambda l: (-round(abs(l.corr), 9), l.symbol1, l.symbol2)):
        if joined[link.symbol1] is not joined[link.symbol2]:
            joined[link.symbol1] |= joined[link.symbol2]
            joined |= dict.fromkeys(joined[link.symbol2], joined[link.symbol1])
            expected.append((link.symbol1, link.symbol2))
    assert expected and sorted(zip(tree.symbol1, tree.symbol2, strict=True)) == sorted(expected)


def test_jobs_without_any_usable_deal(spark, tmp_path):
    bad = [("AAA1", "F", "not a moment", 1, 1.0, 1, 1, "B")]
    write_table(spark, tmp_path, "ticks", bad)
    jobs = (ticks.asynchronous_pair_correlations, ticks.last_price_spreads, ticks.trading_bursts, ticks.volume_subtotals)
    assert [job(spark, str(tmp_path)).count() for job in jobs] == [0, 0, 0, 0]


def test_more_deals_make_more_tasks_not_larger_ones(spark, data_root, monkeypatch):
    held = []

    def compare(rows, *args):
        held.extend(n for _, n in rows.groupBy(F.spark_partition_id()).count().collect())
        return compare_with_last_known(rows, *args)

    monkeypatch.setattr(ticks, "TASK_DEALS", 100, raising=False)
    monkeypatch.setattr(ticks, "compare_with_last_known", compare)
    ticks.last_price_spreads(spark, f"{data_root}/sf0.001")
    assert sum(held) > 2000 and max(held) < 200
