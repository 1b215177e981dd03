"""Runs of rows that follow each other within a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def bursts(rows: DataFrame, gap_ms: int, counts: list[str]) -> DataFrame:
    """``symbol, first_ms, last_ms`` and summed ``counts`` of every longest run with steps of at most ``gap_ms``.

    ``rows`` has ``symbol``, ``ts_ms`` and the counts.  Session windows find the runs inside each hour, so even a
    dominant symbol is spread over tasks.  Only these runs, not the rows, are then put in order per symbol to join
    those that go on across hours.
    """
    # A row exactly one gap after the last still belongs to the session.
    window = F.session_window(F.timestamp_millis("ts_ms"), f"{gap_ms} milliseconds")
    sums = [F.sum(c).alias(c) for c in counts]
    hourly = rows.groupBy("symbol", F.floor(F.col("ts_ms") / HOUR_MS).alias("hour"), window).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), *sums
    )
    in_order = Window.partitionBy("symbol").orderBy("first_ms")
    new = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(in_order) > gap_ms, F.lit(True))
    runs = hourly.withColumn("new", new.cast("long")).withColumn("run", F.sum("new").over(in_order))
    return (
        runs.groupBy("symbol", "run")
        .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), *sums)
        .drop("run")
    )
