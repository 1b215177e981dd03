"""Streaming jobs: input arrives in stages, the query stops and restarts from its checkpoint,
and the final table equals the batch answer over all the input.

The staged files are slices of the stored tables; the second stage repeats
rows of the first (repeated exports) and carries back-dated (late) deals.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, write_table
from tests.helpers import assert_frames_match
from tickloom.plans import reference_sql
from tickloom.streaming import alerts, fills, jobs


def _stage(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


@pytest.fixture(scope="module")
def staged(spark, data_root, tmp_path_factory):
    base = os.path.join(data_root, "sf0.01")
    landing = str(tmp_path_factory.mktemp("landing"))
    ticks = spark.read.parquet(f"{base}/ticks.parquet")
    first = ticks.where("deal_id % 3 <> 0")
    second = ticks.where("deal_id % 3 = 0").unionByName(ticks.where("deal_id % 7 = 0"))
    return base, landing, first, second


def _run_twice(spark, staged, start, out):
    base, landing, first, second = staged
    folder = os.path.join(landing, os.path.basename(out))
    os.makedirs(folder, exist_ok=True)
    _stage(spark, first, folder, "part1")
    start(spark, folder, out, "*.parquet").awaitTermination()
    _stage(spark, second, folder, "part2")
    start(spark, folder, out, "*.parquet").awaitTermination()
    return base


def test_word_counts_each_line_once(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{base}/corpus_lines.parquet")
    folder, out = str(tmp_path / "text"), str(tmp_path / "words")
    _stage(spark, lines.where("line_no % 2 = 0"), folder, "a")
    jobs.word_counts_stream(spark, folder, out, "*.parquet").awaitTermination()
    jobs.word_counts_stream(spark, folder, out, "*.parquet").awaitTermination()
    _stage(spark, lines.where("line_no % 2 = 1"), folder, "b")
    jobs.word_counts_stream(spark, folder, out, "*.parquet").awaitTermination()
    got = jobs.current_top_words(spark, f"{out}/table").toPandas()
    exp = duck(base).execute(reference_sql("streaming_word_counts")).df()
    assert_frames_match(got, exp, ["word"])


def test_exported_candle_files_read_back_exactly(spark, data_root, tmp_path):
    from tickloom.plans import candle_tables, ticks
    from tickloom.sources.candle_files import read_candle_files, validated_candles

    base = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "export")
    candle_tables.export_candle_files(spark, base, output=out).count()
    back = validated_candles(read_candle_files(spark, out)).select("symbol", "moment", "open", "high", "low", "close")
    assert_frames_match(back.toPandas(), ticks.session_candles(spark, base).toPandas(), ["symbol", "moment"], tol=0)
    lines = read_candle_files(spark, out).count()
    candle_tables.export_candle_files(spark, base, output=out).count()
    assert read_candle_files(spark, out).count() == lines


def test_watermarked_candles_drop_deals_behind_the_watermark(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    # Made-up deals: the first file repeats deal 2 and runs to 10:30; the second brings one deal 20
    # minutes behind (dropped) and one 5 minutes behind (kept), then later deals.
    first = [
        ("AAA", "F", "20250303100100000", 1, 10.0, 1, 1, "B"),
        ("AAA", "F", "20250303100400000", 2, 11.0, 1, 1, "B"),
        ("AAA", "F", "20250303100400000", 2, 11.0, 1, 1, "B"),
        ("AAA", "F", "20250303103000000", 3, 12.0, 1, 1, "B"),
    ]
    second = [
        ("AAA", "F", "20250303101000000", 4, 99.0, 1, 1, "B"),
        ("AAA", "F", "20250303102600000", 5, 13.0, 1, 1, "B"),
        ("AAA", "F", "20250303110000000", 6, 14.0, 1, 1, "B"),
    ]
    write_table(spark, f"{folder}/a", "ticks", first)
    jobs.watermarked_candles_stream(spark, folder, out, "*.parquet").awaitTermination()
    write_table(spark, f"{folder}/b", "ticks", second)
    jobs.watermarked_candles_stream(spark, folder, out, "*.parquet").awaitTermination()
    got = {r["moment"]: (r["open"], r["close"], r["deals"]) for r in spark.read.parquet(f"{out}/table").collect()}
    assert got["20250303100000000"] == (10.0, 11.0, 2)
    assert "20250303101000000" not in got
    assert got["20250303102500000"] == (13.0, 13.0, 1)
    assert "20250303110000000" not in got  # still open: its window has not passed the watermark


def test_deal_store_is_idempotent_under_replay(spark, tmp_path):
    from tickloom.streaming.io import store_new_rows

    store = str(tmp_path / "deals")
    # Made-up deals: batch 1 has a repeated copy; batch 2 repeats deal 2 and adds deal 3.
    b1 = spark.createDataFrame([(1, "d1"), (2, "d1"), (2, "d1")], "deal_id long, day string")
    b2 = spark.createDataFrame([(2, "d1"), (3, "d2")], "deal_id long, day string")
    assert sorted(r[0] for r in store_new_rows(b1, store, "deal_id", "day", 1).collect()) == [1, 2]
    assert sorted(r[0] for r in store_new_rows(b1, store, "deal_id", "day", 1).collect()) == [1, 2]
    assert [r[0] for r in store_new_rows(b2, store, "deal_id", "day", 2).collect()] == [3]
    assert [r[0] for r in store_new_rows(b2, store, "deal_id", "day", 2).collect()] == [3]
    stored = spark.read.parquet(store)
    assert sorted(r[0] for r in stored.select("deal_id").collect()) == [1, 2, 3]


def test_incremental_candles_from_the_loaded_trade_table(spark, data_root, tmp_path):
    from tickloom.plans import candle_tables, trade_lines

    base = os.path.join(data_root, "sf0.01")
    loaded = str(tmp_path / "loaded")
    trade_lines.load_trade_lines(spark, base, output=loaded).count()
    root = str(tmp_path / "table")
    days = sorted(r[0] for r in spark.read.parquet(f"{loaded}/trades").select("trade_day").distinct().collect())
    candle_tables.update_candles_by_day(spark, base, root, days=days, batch_days=9, trades=f"{loaded}/trades")
    got = candle_tables.read_candle_table(spark, root)
    # The loaded table keeps one line per deal, so its candles are the raw-line candles with deal counts.
    from tickloom.operators import candles as C
    from tickloom.operators.trades import filter_session

    d = filter_session(trade_lines._deals(spark, base), "1000", "1800")
    exp = C.candles(d, 300_000, break_ties=True, count_deals=True)
    assert_frames_match(got.toPandas(), exp.toPandas(), ["symbol", "moment"], tol=0)


def test_reprocessed_day_without_deals_leaves_no_candles(spark, tmp_path):
    from tickloom.plans import candle_tables

    # Made-up deals: the second export has lost the deal of the first day.
    deals = [("AAA", "F", f"2025030{d}100100000", d, 10.0, 1, 1, "B") for d in (3, 4)]
    write_table(spark, f"{tmp_path}/a", "ticks", deals)
    write_table(spark, f"{tmp_path}/b", "ticks", deals[1:])
    root = f"{tmp_path}/table"
    candle_tables.update_candles_by_day(spark, f"{tmp_path}/a", root)
    assert candle_tables.read_candle_table(spark, root).count() == 2
    # Rows of a run that stopped before it was recorded are not read.
    candles = spark.read.schema(candle_tables.CANDLE_TABLE_DDL).parquet(f"{root}/candles")
    stopped = candles.drop("run").selectExpr("*", "'0000000002-stopped' AS run")
    stopped.write.mode("append").partitionBy("day", "run").parquet(f"{root}/candles")
    assert candle_tables.read_candle_table(spark, root).count() == 2
    candle_tables.update_candles_by_day(spark, f"{tmp_path}/b", root, days=["20250303"], redo=True)
    assert [r["moment"] for r in candle_tables.read_candle_table(spark, root).collect()] == ["20250304100000000"]


def test_deal_copied_to_another_day_is_kept_once(spark, tmp_path):
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    # Made-up export lines: deal 7 arrives first from the later file, then from the earlier one, on another day.
    late = [("b.csv", 1, "AAA,F,20250304100000000,7,2.0,1,1,B"), ("b.csv", 2, "AAA,F,20250304100000000,8,3.0,1,1,B")]
    early = [("a.csv", 1, "AAA,F,20250303100000000,7,1.0,1,1,B"), ("c.csv", 1, "AAA,F,20250305100000000,8,9.0,1,1,B")]
    write_table(spark, f"{folder}/1", "tick_lines", late)
    jobs.trade_ingest_stream(spark, folder, out, "*.parquet").awaitTermination()
    stored = set((tmp_path / "out" / "trades" / "rows").rglob("*.parquet"))
    write_table(spark, f"{folder}/2", "tick_lines", early)
    jobs.trade_ingest_stream(spark, folder, out, "*.parquet").awaitTermination()
    got = sorted((r["deal_id"], r["src_file"], r["price"]) for r in jobs.ingested_trades(spark, out).collect())
    assert got == [(7, "a.csv", 1.0), (8, "b.csv", 3.0)]
    # The second batch rewrote nothing that was stored before.
    assert stored <= set((tmp_path / "out" / "trades" / "rows").rglob("*.parquet"))


def test_rejected_lines_appear_once_across_restarts(spark, tmp_path):
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    # Made-up export lines.
    write_table(spark, f"{folder}/1", "tick_lines", [("a", 1, "#SYMBOL"), ("a", 2, ""), ("a", 3, "x,y")])
    jobs.reject_stream(spark, folder, out, "*.parquet").awaitTermination()
    jobs.reject_stream(spark, folder, out, "*.parquet").awaitTermination()
    write_table(spark, f"{folder}/2", "tick_lines", [("b", 1, "x,y"), ("b", 2, "AAA,F,20250303100000000,7,10.5d,1,1,B")])
    jobs.reject_stream(spark, folder, out, "*.parquet", max_files=1).awaitTermination()
    got = sorted(tuple(r) for r in jobs._read(spark, f"{out}/table", jobs.REJECTS_DDL).collect())
    assert got == [("a", 2, "blank"), ("a", 3, "fields"), ("b", 1, "fields"), ("b", 2, "price")]

# Registered jobs and the key of their result.
STORED_AS_FOLDERS = [
    (jobs.streaming_daily_range, ["day", "symbol"]),
    (fills.streaming_fill_matching, ["fill_id"]),
    (jobs.streaming_job_log_stats, ["log_file"]),
    (jobs.streaming_lagged_correlations, ["symbol1", "symbol2", "width_s", "shift"]),
    (jobs.streaming_session_candles, ["symbol", "moment"]),
    (jobs.streaming_word_counts, ["word"]),
    (jobs.watermarked_candle_stream, ["symbol", "moment"]),
    (jobs.streaming_trade_ingest, ["deal_id"]),
    (jobs.streaming_trade_quarantine, ["src_file", "line_no"]),
    (alerts.silent_instrument_alerts, ["symbol", "last_moment"]),
]


@pytest.mark.parametrize("job, key", STORED_AS_FOLDERS, ids=lambda x: getattr(x, "__name__", ""))
def test_a_table_of_several_files_gives_the_rows_of_one_file(spark, data_root, tmp_path, job, key):
    base = os.path.join(data_root, "sf0.001")
    for name in ("ticks", "tick_lines", "broker_fills", "corpus_lines", "job_log_lines"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = job(spark, base).toPandas()
    assert len(expected)
    assert_frames_match(job(spark, str(tmp_path)).toPandas(), expected, key)
