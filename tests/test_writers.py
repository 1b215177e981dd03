"""Ordered reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickloom.sources.writers import write_report


@pytest.mark.parametrize("single", [True, False])
def test_reports_are_in_order_and_a_single_file_is_sorted_by_several_tasks(spark, tmp_path, single):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("key"), "id")
        returned = write_report(rows, f"{tmp_path}/report", F.concat_ws(" ", "key", "id"), [F.col("key").desc(), "id"], single)
        assert returned.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    files = sorted((tmp_path / "report").glob("part-*"))
    assert (len(files) == 1) == single
    lines = [tuple(map(int, line.split())) for file in files for line in file.read_text().splitlines()]
    assert len(lines) == 5000 and lines == sorted(lines, key=lambda row: (-row[0], row[1]))
    assert [tuple(row) for row in returned.collect()] == lines


def test_an_empty_report(spark, tmp_path):
    assert write_report(spark.range(0), f"{tmp_path}/report", F.col("id").cast("string"), ["id"], True).count() == 0
    assert spark.read.text(f"{tmp_path}/report").count() == 0
