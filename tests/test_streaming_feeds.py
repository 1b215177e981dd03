"""Fill matching and silence alerts with input in stages, a restart between them, against the batch answer."""

from __future__ import annotations

import pytest

from tests.conftest import duck
from tests.helpers import assert_frames_match
from tickloom.plans import reference_sql
from tickloom.streaming.alerts import silence_alert_stream, silence_alerts
from tickloom.streaming.fills import fill_matching_stream, matched_fills


def _add(df, folder):
    df.coalesce(1).write.mode("append").parquet(str(folder))


@pytest.fixture
def base(data_root):
    return f"{data_root}/sf0.01"


def test_fills_match_whatever_arrives_first(spark, base, tmp_path):
    fills, deals = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("broker_fills", "ticks"))
    folders, out = (tmp_path / "fills", tmp_path / "deals"), str(tmp_path / "out")
    # Reports before and after their deals; some rows arrive in both stages.
    for part_of_fills, part_of_deals in (("fill_id % 2 = 0", "deal_id % 3 > 0"), ("fill_id % 2 = 1 OR fill_id % 5 = 0", "deal_id % 3 < 2")):
        _add(fills.where(part_of_fills), folders[0])
        _add(deals.where(part_of_deals), folders[1])
        fill_matching_stream(spark, *map(str, folders), out).awaitTermination()
    fill_matching_stream(spark, *map(str, folders), out).awaitTermination()
    expected = duck(base).execute(reference_sql("streaming_fill_matching")).df()
    assert_frames_match(matched_fills(spark, out).toPandas(), expected, ["fill_id"])


def test_alerts_do_not_depend_on_the_batches(spark, base, tmp_path):
    deals = spark.read.parquet(f"{base}/ticks.parquet")
    cuts = deals.approxQuantile("deal_id", [0.0, 0.3, 0.31, 1.0], 0.0)
    folder, out = tmp_path / "deals", str(tmp_path / "out")
    for low, high in zip(cuts, cuts[1:], strict=False):
        _add(deals.where(f"deal_id BETWEEN {int(low)} AND {int(high)}"), folder)
        silence_alert_stream(spark, str(folder), out).awaitTermination()
    expected = duck(base).execute(reference_sql("silent_instrument_alerts")).df()
    assert_frames_match(silence_alerts(spark, out).toPandas(), expected, ["symbol", "last_moment"])
