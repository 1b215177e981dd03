"""Hand-made inputs for the rules that the stored tables cannot pin down.

All rows here are made up for the tests: tiny trade exports, close series
with a known leader, a three-line text and one job log.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import write_table
from tickloom.operators import candles as C
from tickloom.operators.correlation import pearson
from tickloom.operators.pairs import align_pairs_lagged, signed_shifts
from tickloom.operators.returns import pair_returns
from tickloom.operators.trades import (
    filter_days,
    filter_session,
    filter_session_aligned,
    filter_symbols,
    with_bucket,
)
from tickloom.plans import candles, logs, text, trade_lines
from tickloom.sources.candle_files import validated_candles
from tickloom.sources.tables import SCHEMAS, read_tick_lines
from tickloom.sources.trade_lines import parse_trade_lines, usable_deals

# Made-up trade export: a header, boundary deals, a late deal number, bad price,
# bad deal id and a short line.
TRADE_LINES = [
    "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION",
    "AAA,F,20110111095959999,1,9.0,1,10,B",
    "AAA,F,20110111100001000,3,10.5,1,10,B",
    "AAA,F,20110111100002000,2,10.0,1,10,S",
    "AAA,F,20110111100459999,4,10.25,1,10,B",
    "AAA,F,20110111100500000,5,11.0,1,10,B",
    "AAA,F,20110111100500001,6,12.0,1,10,S",
    "AAA,F,20110111101000000,7,13.0,1,10,B",
    "AAA,F,20110111101000001,8,14.0,1,10,B",
    "AAA,F,20110112100000000,9,15.0,1,10,S",
    "AAAB,F,20110111100000000,10,50.0,1,10,B",
    "AAA,F,20110111100003000,11,oops,1,10,B",
    "AAA,F,20110111100004000,x,99.0,1,10,B",
    "BBB,F,20110111100000000,12,20.0",
]


@pytest.fixture(scope="module")
def trade_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trades"))
    rows = [("deals/20110111/a.csv", i + 1, line) for i, line in enumerate(TRADE_LINES)]
    write_table(spark, folder, "tick_lines", rows)
    return folder


def test_line_typing_counts(spark, trade_folder):
    lines = read_tick_lines(spark, trade_folder)
    assert usable_deals(lines).count() == 11
    assert usable_deals(lines, require_id=False).count() == 12
    assert usable_deals(lines, exact_fields=8).count() == 10
    reasons = {r["line_no"]: r["reason"] for r in parse_trade_lines(lines).where("reason is not null").collect()}
    assert reasons == {12: "price", 13: "deal_id"}


def test_symbol_match_full_and_prefix(spark, trade_folder):
    d = usable_deals(read_tick_lines(spark, trade_folder))
    assert filter_symbols(d, "AAA", "full").count() == 9
    assert filter_symbols(d, "AAA", "prefix").count() == 10


def test_daily_price_report(spark, trade_folder, tmp_path):
    rows = trade_lines.daily_price_report(spark, trade_folder, output=str(tmp_path / "report")).collect()
    assert [tuple(r) for r in rows] == [
        ("20110111", "AAA", 99.0, 9.0),
        ("20110111", "AAAB", 50.0, 50.0),
        ("20110111", "BBB", 20.0, 20.0),
        ("20110112", "AAA", 15.0, 15.0),
    ]
    lines = (tmp_path / "report").glob("part-*")
    text_lines = [ln for p in sorted(lines) for ln in p.read_text().splitlines()]
    assert text_lines[0] == "20110111 AAA 99.0 9.0"


def test_bucket_origins(spark, trade_folder):
    d = usable_deals(read_tick_lines(spark, trade_folder)).where("deal_id = 9")
    epoch = with_bucket(d, 420_000, "epoch").select("bucket_ms").first()[0]
    midnight = with_bucket(d, 420_000, "midnight").select("bucket_ms").first()[0]
    day = (epoch // 86_400_000) * 86_400_000
    assert (epoch - day, midnight - day) == (36_000_000, 35_700_000)


def _candles(spark, folder, rule):
    d = filter_symbols(usable_deals(read_tick_lines(spark, folder)), "AAA", "full")
    if rule == "half_open":
        d = filter_days(d, "20110111", "20110112")
        d = filter_session(d, "1000", "1010")
        c = C.candles(d, 300_000, break_ties=True)
    elif rule == "ceil":
        d = filter_days(d, "20110111", "20110112", inclusive_end=True)
        d = filter_session_aligned(d, "1000", "1010", 300_000, "ceil")
        c = C.candles(d, 300_000, origin="epoch", break_ties=True)
    else:
        d = filter_days(d, "20110111", "20110112")
        d = filter_session_aligned(d, "1000", "1010", 300_000, "floor")
        c = C.candles(d, 300_000, origin="midnight", break_ties=True)
    return {r["moment"]: (r["open"], r["high"], r["low"], r["close"]) for r in c.collect()}


def test_candle_boundary_rules(spark, trade_folder):
    assert _candles(spark, trade_folder, "half_open") == {
        "20110111100000000": (10.0, 10.5, 10.0, 10.25),
        "20110111100500000": (11.0, 12.0, 11.0, 12.0),
    }
    assert _candles(spark, trade_folder, "ceil") == {
        "20110111100000000": (10.0, 10.5, 10.0, 10.25),
        "20110111100500000": (11.0, 11.0, 11.0, 11.0),
        "20110112100000000": (15.0, 15.0, 15.0, 15.0),
    }
    assert _candles(spark, trade_folder, "floor") == {
        "20110111100000000": (10.0, 10.5, 10.0, 10.25),
        "20110111100500000": (11.0, 12.0, 11.0, 12.0),
        "20110111101000000": (13.0, 13.0, 13.0, 13.0),
    }


def test_candles_written_one_folder_per_symbol(spark, trade_folder, tmp_path):
    out = tmp_path / "candles"
    back = trade_lines.candles_floor_rule(spark, trade_folder, output=str(out))
    assert back.count() > 0
    folders = sorted(p.name for p in out.iterdir() if p.is_dir())
    assert folders == ["_part=AAA", "_part=AAAB", "_part=BBB"]
    for folder in out.iterdir():
        if folder.is_dir():
            lines = [ln for p in sorted(folder.glob("part-*")) for ln in p.read_text().splitlines()]
            moments = [ln.split(",")[1] for ln in lines]
            assert moments == sorted(moments)
            assert all(ln.startswith(folder.name.split("=", 1)[1] + ",") for ln in lines)


# Made-up closes: B leads A by one bucket, C is constant, D has gaps.
CLOSES = {
    "A": [100, 110, 99, 120, 90, 108],
    "B": [55, 49.5, 60, 45, 54, 50],
    "C": [7, 7, 7, 7, 7, 7],
    "D": [20, None, 22, 21, None, 25],
}
EXPECTED = {
    ("A", "B", -1): (0.779275, 4),
    ("A", "B", 0): (-0.914351, 5),
    ("A", "B", 1): (1.0, 4),
    ("A", "D", -1): (1.0, 2),
    ("A", "D", 0): (-0.994392, 3),
    ("A", "D", 1): (1.0, 2),
    ("B", "D", -1): (-1.0, 2),
    ("B", "D", 0): (0.942734, 3),
    ("B", "D", 1): (-1.0, 2),
}


def test_lead_lag_sign_and_gaps(spark):
    rows = [
        (5000, s, 1_300_000_000_000 + i * 5000, float(v))
        for s, vs in CLOSES.items()
        for i, v in enumerate(vs)
        if v is not None
    ]
    closes = spark.createDataFrame(rows, "width_ms long, symbol string, bucket_ms long, close double")
    keys = ["width_ms", "shift", "symbol1", "symbol2"]
    r = pair_returns(align_pairs_lagged(closes, signed_shifts([0, 1])), keys)
    got = {(x["symbol1"], x["symbol2"], x["shift"]): (x["corr"], x["n_returns"]) for x in pearson(r, keys).collect()}
    assert set(got) == set(EXPECTED)
    for k, (corr, n) in EXPECTED.items():
        assert got[k][1] == n
        assert math.isclose(got[k][0], corr, abs_tol=5e-6)


def test_returns_carry_across_days(spark):
    day = 86_400_000
    # Made-up pair series whose shared moments fall on three different days.
    rows = [(1, 2, t, c1, c2) for t, c1, c2 in [(day + 1, 1.0, 2.0), (3 * day + 5, 2.0, 3.0), (3 * day + 9, 4.0, 3.0), (7 * day, 2.0, 6.0)]]
    df = spark.createDataFrame(rows, "symbol1 int, symbol2 int, t long, close1 double, close2 double")
    got = {(r["t"], r["prev_t"], r["ret1"], r["ret2"]) for r in pair_returns(df, ["symbol1", "symbol2"]).collect()}
    assert got == {
        (3 * day + 5, day + 1, 1.0, 0.5),
        (3 * day + 9, 3 * day + 5, 1.0, 0.0),
        (7 * day, 3 * day + 9, -0.5, 1.0),
    }


@pytest.fixture(scope="module")
def text_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("text"))
    # Made-up three-line text with tabs, double spaces and punctuation.
    rows = [("t.txt", 1, "red fish blue fish"), ("t.txt", 2, " red\tbird  Fish, bird"), ("t.txt", 3, "")]
    write_table(spark, folder, "corpus_lines", rows)
    return folder


def test_top_words_keep_ties(spark, text_folder, tmp_path):
    got = [tuple(r) for r in text.most_frequent_words(spark, text_folder, output=str(tmp_path / "top")).collect()]
    assert got == [("bird", 2), ("fish", 2), ("red", 2)]


def test_word_length_histogram(spark, text_folder, tmp_path):
    got = {r["word_len"]: r["n"] for r in text.word_length_histogram(spark, text_folder, output=str(tmp_path / "h")).collect()}
    assert got == {3: 2, 4: 5, 5: 1}


def test_utf16_lengths_count_surrogate_pairs(spark):
    from tickloom.functions.text import code_point_length, utf16_length

    df = spark.createDataFrame([("a\U0001F600b",), ("é",)], "w string")
    got = [(r[0], r[1]) for r in df.select(code_point_length("w"), utf16_length("w")).collect()]
    assert got == [(3, 4), (1, 1)]


def test_job_log_stats(spark, tmp_path):
    # A made-up run log with CR line ends and an "occupied slots" line that must not count.
    log = [
        "25/01/01 10:00:00 INFO mapreduce.Job: Running job: job_1",
        "25/01/01 10:00:09 INFO mapreduce.Job: Job job_1 completed successfully",
        "25/01/01 10:00:10 INFO mapreduce.Job: Counters: 7",
        "\tFile System Counters",
        "\t\tFILE: Number of bytes read=100",
        "\t\tFILE: Number of bytes written=200\r",
        "\t\tWASB: Number of bytes read=1000",
        "\t\tWASB: Number of bytes written=5",
        "\tJob Counters ",
        "\t\tTotal time spent by all maps in occupied slots (ms)=999",
        "\t\tTotal time spent by all map tasks (ms)=40",
        "\t\tTotal time spent by all reduce tasks (ms)=2",
        "the surreal part is not a timing line",
        "real\t1m2.500s\r",
    ]
    folder = str(tmp_path)
    write_table(spark, folder, "job_log_lines", [("logs/a/result_2nodes_4reducers_0.txt", i + 1, ln) for i, ln in enumerate(log)])
    s = logs.job_log_stats(spark, folder).first()
    assert (s["task_ms"], s["io_bytes"], s["wall_s"]) == (42, 1305, 62.5)
    counters = {(r["grp"], r["name"]): r["value"] for r in logs.job_log_counters(spark, folder).collect()}
    assert counters[("Job Counters", "Total time spent by all map tasks (ms)")] == 40
    assert counters[("File System Counters", "FILE: Number of bytes written")] == 200
    st = logs.run_status(spark, folder).first()
    assert (st["jobs"], st["completed"], st["failed"], st["has_real"], st["ok"]) == (1, 1, 0, True, True)
    sweep = logs.reducer_sweep_summary(spark, folder).first()
    assert (sweep["nodes"], sweep["reducers"], sweep["runs"], sweep["best_wall_s"]) == (2, 4, 1, 62.5)


def test_bad_moments_are_rejected(spark):
    from tickloom.functions.moments import is_valid_moment, moment_ms

    df = spark.createDataFrame(
        [("20250311246000000",), ("20250230101500000",), ("2025031110000112",), ("20250311100001120",), (None,)], "m string"
    )
    got = [r[0] for r in df.select(is_valid_moment("m")).collect()]
    assert got == [False, False, False, True, False]
    ms = df.where(F.col("m") == "20250311100001120").select(moment_ms("m")).first()[0]
    assert ms == 1741687201120


def test_missing_close_outside_the_session_fails_the_correlations(spark, tmp_path):
    rows = [("AAA1", f"202503031000{s:02d}000", 1.0, 1.0, 1.0, 1.0) for s in range(0, 60, 5)]
    write_table(spark, tmp_path, "candle_bars", rows + [("AAA1", "20250303090000000", 1.0, 1.0, 1.0, None)])
    with pytest.raises(ValueError, match="without close"):
        candles.pair_correlations(spark, str(tmp_path))


@pytest.mark.parametrize("moment, close", [("20250303090000000", None), ("2025-03-03", 1.0)])
def test_unusable_candles_fail_whatever_is_read(spark, moment, close):
    bars = spark.createDataFrame([("AAA1", moment, 1.0, 1.0, 1.0, close)], SCHEMAS["candle_bars"])
    for read in (lambda df: df.count(), lambda df: df.select("symbol").collect()):
        with pytest.raises(Exception, match="candle"):
            read(validated_candles(bars))


def test_every_candle_check_names_its_rows(spark, tmp_path):
    # Made-up candles, one for each kind of fault.
    rows = [
        ("GOOD", "20250303100000000", 2.0, 3.0, 1.0, 2.0),
        ("MOM", "2025-03-03", 2.0, 3.0, 1.0, 2.0),
        ("GRID", "20250303100001000", 2.0, 3.0, 1.0, 2.0),
        ("ORD", "20250303100000000", 4.0, 3.0, 1.0, 2.0),
        ("NEG", "20250303100000000", 0.0, 3.0, 0.0, 2.0),
        ("REP", "20250303100000000", 2.0, 3.0, 1.0, 2.0),
        ("REP", "20250303100000000", 2.0, 3.0, 1.0, 2.0),
    ]
    write_table(spark, tmp_path, "candle_bars", rows)
    got = {(r["symbol"], r["check"], r["rows"]) for r in candles.candle_bar_checks(spark, str(tmp_path)).collect()}
    assert got == {
        ("MOM", "bad_moment", 1),
        ("GRID", "off_grid", 1),
        ("ORD", "ohlc_order", 1),
        ("NEG", "non_positive", 1),
        ("REP", "repeated", 2),
    }


def test_loaded_days_get_few_files(spark, data_root, tmp_path):
    from tickloom.plans.trade_lines import load_trade_lines

    load_trade_lines(spark, f"{data_root}/sf0.01", output=str(tmp_path))
    days = list((tmp_path / "trades").glob("trade_day=*"))
    assert len(days) > 20
    assert all(len(list(day.glob("*.parquet"))) <= 2 for day in days)
