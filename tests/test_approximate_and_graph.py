"""Jobs without exact SQL: checked against brute force or their stated error bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import duck, write_table
from tickloom.operators.ordering import prefix_max_before
from tickloom.plans import candles, reference_sql, text, ticks

WORDS = "WITH w AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM corpus_lines)"


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_heavy_hitters_bounds(spark, base):
    exact = duck(base).execute(WORDS + " SELECT word, count(*) AS n FROM w GROUP BY word").df()
    total = exact.n.sum()
    got = text.approx_top_words(spark, base).toPandas()
    must = set(exact[exact.n >= 0.001 * total].word)
    never = set(exact[exact.n < 0.0005 * total].word)
    assert must <= set(got.word)
    assert not (set(got.word) & never)
    merged = got.merge(exact, on="word")
    assert ((merged.n_est - merged.n).abs() <= 0.0005 * total).all()


def test_distinct_word_estimates(spark, base):
    exact = duck(base).execute(WORDS + " SELECT file_name, count(DISTINCT word) AS d FROM w GROUP BY 1").df()
    got = text.approx_distinct_words(spark, base).toPandas().merge(exact, on="file_name")
    assert len(got) == len(exact)
    assert ((got.distinct_est - got.d).abs() <= 0.05 * got.d).all()
    small = got[got.d < 100]
    assert (small.distinct_est == small.d).all()


def test_price_quantile_ranks(spark, base):
    q = ticks.approx_price_quantiles(spark, base).toPandas()
    prices = duck(base).execute(
        """SELECT substr(moment, 1, 8) AS day, symbol, list(price ORDER BY price) AS ps FROM
           (SELECT DISTINCT deal_id, symbol, moment, price FROM ticks
            WHERE regexp_full_match(moment, '[0-9]{17}') AND price IS NOT NULL AND isfinite(price)
              AND try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL) GROUP BY 1, 2"""
    ).df()
    m = q.merge(prices, on=["day", "symbol"])
    assert len(m) == len(q) == len(prices)
    for _, row in m.iterrows():
        ps = np.asarray(row.ps)
        n = len(ps)
        assert row.n == n
        assert row.p05 <= row.p50 <= row.p95
        for qq, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(qq * n)
            slack = 0 if n <= 100 else math.ceil(0.01 * n)
            positions = np.nonzero(ps == v)[0] + 1
            assert positions.size and np.min(np.abs(positions - target)) <= slack


def test_correlation_clusters_match_union_find(spark, base):
    sql = reference_sql("pair_correlations").replace("count(*) >= 2", "count(*) >= 20")
    edges = duck(base).execute(sql).df()
    edges = edges[edges["corr"].abs() >= 0.6]
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in zip(edges.symbol1, edges.symbol2):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {s: find(s) for s in list(parent)}
    got = {r["symbol"]: (r["cluster"], r["size"]) for r in candles.correlation_clusters(spark, base).collect()}
    assert set(got) == set(expected)
    for s, root in expected.items():
        assert got[s] == (root, sum(1 for v in expected.values() if v == root))


def test_components_on_a_long_chain(spark):
    from tickloom.operators.graph import connected_components

    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x1", "x2")], "src string, dst string")
    got = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(41))
    assert got["x1"] == got["x2"] == "x1"


def test_prefix_max_across_chunks(spark):
    rng = np.random.default_rng(7)
    rows = [("S" if i % 3 else "T", int(i), int(v)) for i, v in enumerate(rng.integers(0, 1000, 500))]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = prefix_max_before(df, ["k"], "o", "v", "pm", target_rows=17)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.withColumn("pm", F.max("v").over(w))
    assert sorted(map(tuple, got.select("k", "o", "v", "pm").collect())) == sorted(map(tuple, exp.collect()))


def test_candle_loader_fails_on_unusable_rows(spark, tmp_path):
    # Made-up candle rows: one candle exported twice, then one bad row per case.
    good = [("AB1", "20250303100000000", 1.0, 2.0, 0.5, 1.5), ("AB1", "20250303100000000", 1.0, 2.0, 0.5, 1.5)]
    folder = str(tmp_path / "good")
    write_table(spark, folder, "candle_bars", good)
    assert candles.load_candle_files(spark, folder).count() == 1
    for name, bad in {
        "null_close": good + [("AB2", "20250303100000000", 1.0, 2.0, 0.5, None)],
        "bad_moment": good + [("AB2", "2025030310000000", 1.0, 2.0, 0.5, 1.0)],
        "conflict": good + [("AB1", "20250303100000000", 1.0, 2.0, 0.5, 1.6)],
    }.items():
        folder = str(tmp_path / name)
        write_table(spark, folder, "candle_bars", bad)
        with pytest.raises(Exception):
            candles.load_candle_files(spark, folder).collect()
