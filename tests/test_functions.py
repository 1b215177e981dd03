"""Column helpers for moments, numbers and words, checked against plain Python."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tickloom.functions.moments import (
    floor_from_midnight,
    floor_to,
    format_moment,
    hhmm_to_ms,
    moment_ms,
)
from tickloom.functions.numbers import parse_finite_double, parse_long
from tickloom.functions.text import words_of
from tickloom.operators.trades import session_bounds_aligned


def test_moment_round_trip_and_zone_independence(spark):
    rows = [("20250303071025526",), ("20241231235959999",), ("20240229000000000",), ("19991231120000001",)]
    df = spark.createDataFrame(rows, "m string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [(r[0], r[1], r[2]) for r in df.select("m", moment_ms("m"), format_moment(moment_ms("m"))).collect()]
            for m, ms, back in got:
                naive = datetime.datetime.strptime(m[:14], "%Y%m%d%H%M%S").replace(microsecond=int(m[14:]) * 1000)
                epoch = datetime.datetime(1970, 1, 1)
                assert ms == (naive - epoch) // datetime.timedelta(milliseconds=1)
                assert back == m
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bucket_floors(spark):
    day = 86_400_000
    df = spark.createDataFrame([(20_000 * day + 35_999_999,), (20_000 * day + 86_399_999,)], "t long")
    got = df.select(floor_to("t", 420_000), floor_from_midnight("t", 420_000)).collect()
    assert got[0][1] == 20_000 * day + 35_700_000
    assert got[1][1] == 20_000 * day + 86_100_000  # the last, shorter bucket of the day
    assert all(r[0] % 420_000 == 0 for r in got)


def test_session_bounds():
    assert session_bounds_aligned("1000", "1800", 300_000, "ceil") == (36_000_000, 64_500_000)
    assert session_bounds_aligned("1000", "1800", 300_000, "floor") == (36_000_000, 64_800_000)
    assert session_bounds_aligned("1002", "1758", 300_000, "ceil") == (36_300_000, 64_500_000)
    assert hhmm_to_ms("2400") == 86_400_000
    with pytest.raises(ValueError):
        hhmm_to_ms("1260")
    with pytest.raises(ValueError):
        session_bounds_aligned("1000", "1800", 0, "ceil")


def test_number_parsing(spark):
    df = spark.createDataFrame([("12.5",), ("NaN",), ("oops",), ("",), ("-1",), ("1e999",), (None,)], "x string")
    assert [r[0] for r in df.select(parse_finite_double("x")).collect()] == [12.5, None, None, None, -1.0, None, None]
    ids = spark.createDataFrame([("123",), ("+7",), ("x9",), ("99999999999999999999",), ("1.0",)], "x string")
    assert [r[0] for r in ids.select(parse_long("x")).collect()] == [123, 7, None, None, None]


def test_words_keep_other_white_space(spark):
    # Made-up line with a no-break space and an ideographic space inside words.
    df = spark.createDataFrame([(" a b\tc\fd\r\ne　f  ",)], "line string")
    assert df.select(words_of("line")).first()[0] == ["a b", "c", "d", "e　f"]
    assert df.select(F.size(words_of(F.lit("")))).first()[0] == 0


def test_tokenizer_matches_a_plain_regex_on_random_text(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list(" \t\n\r\f 　\u000bab,.é́\U0001F600語"))
    lines = st.lists(st.text(alphabet=alphabet, max_size=40), min_size=1, max_size=30)

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(lines)
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "line string")
        got = [r[0] for r in df.select(words_of("line")).collect()]
        assert got == [re.findall(r"[^ \t\n\r\f]+", t) for t in texts]

    check()


def test_moment_parser_matches_the_calendar_on_random_digits(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    digits = st.text(alphabet="0123456789", min_size=17, max_size=17)
    near_valid = st.builds(
        lambda y, mo, d, h, mi, s, ms: f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{s:02d}{ms:03d}",
        st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.integers(0, 999),
    )

    def expected(m):
        parts = [int(m[a:b]) for a, b in ((0, 4), (4, 6), (6, 8), (8, 10), (10, 12), (12, 14))]
        try:
            dt = datetime.datetime(*parts)
        except ValueError:
            return None
        return (dt - datetime.datetime(1970, 1, 1)) // datetime.timedelta(milliseconds=1) + int(m[14:])

    @settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.one_of(digits, near_valid), min_size=1, max_size=40))
    def check(moments):
        df = spark.createDataFrame([(m,) for m in moments], "m string")
        got = [r[0] for r in df.select(moment_ms("m")).collect()]
        assert got == [expected(m) for m in moments]

    check()
