"""The command-line runner on raw files made up for the test and on stored tables."""

from __future__ import annotations

import os

from tickloom import cli


def _read(folder) -> list[str]:
    return [ln for p in sorted(folder.glob("part-*")) for ln in p.read_text().splitlines()]


def test_candles_from_raw_trade_files(spark, tmp_path):
    deals = tmp_path / "deals"
    deals.mkdir()
    # A made-up export file with a header and one bad line.
    (deals / "a.csv").write_text(
        "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION\n"
        "AAA,F,20110111100001000,3,10.5,1,10,B\n"
        "AAA,F,20110111100002000,2,10.0,1,10,S\n"
        "AAA,F,20110111100003000,x,99.0,1,10,B\n"
        "BBB,F,20110111100400000,5,7.0,1,10,B\n"
    )
    out = tmp_path / "candles"
    cli.main(["candles", "--input", str(deals), "--output", str(out), "--candle.width", "300000"])
    assert _read(out / "_part=AAA") == ["AAA,20110111100000000,10.0,10.5,10.0,10.5"]
    assert _read(out / "_part=BBB") == ["BBB,20110111100000000,7.0,7.0,7.0,7.0"]


def test_reports_from_tables(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    cli.main(["top-words", "--tables", base, "--output", str(tmp_path / "w")])
    top = _read(tmp_path / "w")
    assert top and all("\t" in ln for ln in top)
    cli.main(["lagged", "--tables", base, "--output", str(tmp_path / "l"), "--widths", "300", "--shifts", "0,1"])
    lagged = _read(tmp_path / "l")
    values = [abs(float(ln.split(" ")[-1])) for ln in lagged]
    assert values == sorted(values, reverse=True)
    cli.main(["log-stats", "--tables", base, "--output", str(tmp_path / "s")])
    assert len(_read(tmp_path / "s")) > 0


def test_open_bounds_keep_every_deal(spark, tmp_path):
    deals = tmp_path / "deals"
    deals.mkdir()
    # Made-up deals on both ends of a day.
    (deals / "a.csv").write_text(
        "AAA,F,20110111000000000,1,10.0,1,10,B\nAAA,F,20110111235959999,2,11.0,1,10,B\n"
    )
    bounds = ["--candle.date.from=00000000", "--candle.date.to=99999999", "--candle.time.from=0000", "--candle.time.to=9999"]
    for rule in ("ceil", "floor", "half_open"):
        out = tmp_path / rule
        cli.main(["candles", "--input", str(deals), "--output", str(out), "--rule", rule, "--candles.securities=.*", *bounds])
        assert sorted(_read(out / "_part=AAA")) == [
            "AAA,20110111000000000,10.0,10.0,10.0,10.0",
            "AAA,20110111235500000,11.0,11.0,11.0,11.0",
        ]
    cli.main(["lagged", "--input", str(deals), "--output", str(tmp_path / "lagged"), *bounds])


def test_log_stats_of_raw_files_report_the_last_wall_time(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    # A made-up log of two runs.
    text = "Total time spent by all map tasks (ms)=5\nreal\t1m2.5s\nuser\t0m1s\nreal\t0m3.0s\n"
    (logs / "run.txt").write_text(text)
    cli.main(["log-stats", "--input", str(logs), "--output", str(tmp_path / "s")])
    (line,) = _read(tmp_path / "s")
    assert line.split(" ")[1:] == ["5", "0", "3.0"]
