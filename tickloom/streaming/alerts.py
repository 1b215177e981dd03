"""Alerts for instruments that stop trading while others go on, as deals arrive by number.

Whether an instrument is silent depends on all others, but a single task that
sees every deal in order would bound the whole feed.  So a micro-batch is cut
into ranges of deal numbers.  Each range starts from the last moment that every
instrument had before it, and finds for each last moment the first deal that is
late enough.  What ranges find for one last moment is merged to its first alert.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.moments import DAY_MS, format_moment
from tickloom.operators.trades import with_moment_ms
from tickloom.session import cut_lineage, run_folder
from tickloom.sources.tables import TICKS_SCHEMA, table_path
from tickloom.streaming.io import drain, path_exists, start_merging, table_stream, write_batch

ALERTS = "symbol string, last_ms bigint, alert_deal_id bigint"
LAST = "symbol string, last_ms bigint"


def silences(deals: DataFrame, before: DataFrame, silence_ms: int) -> DataFrame:
    """``ALERTS`` rows for ``deals``, given every symbol's last moment ``before`` them.

    A deal raises an alert for each last moment of another symbol that stands when it arrives and is at least
    ``silence_ms`` older on the same day.  Of the alerts for one last moment the first deal's is returned.
    """

    def search(key: tuple, table: pa.Table) -> pa.Table:
        symbols = pc.unique(table["symbol"])
        code = pc.index_in(table["symbol"], symbols).to_numpy()
        deal, t = (table[name].to_numpy(zero_copy_only=False) for name in ("deal_id", "ts_ms"))
        known = np.full(len(symbols), -(2**62))
        earlier = pc.is_null(table["deal_id"]).to_numpy()
        known[code[earlier]] = t[earlier]
        order = np.flatnonzero(~earlier)
        order = order[np.argsort(deal[order])]
        code, deal, t = code[order], deal[order].astype(np.int64), t[order]
        found = []
        for symbol in range(len(symbols)):
            own = np.flatnonzero(code == symbol)
            highest = np.maximum.accumulate(np.append(known[symbol], t[own]))
            newer = highest[1:] > highest[:-1]
            # Each last moment stands from the deal that set it to the next deal that is newer.
            starts, last = np.append(0, own[newer]), np.append(known[symbol], highest[1:][newer])
            ends = np.append(starts[1:], len(t))
            some = np.flatnonzero(ends > starts)
            latest = np.maximum.reduceat(t, starts[some]) if len(some) else t[:0]
            for i in some[latest >= last[some] + silence_ms]:
                stretch = t[starts[i] : ends[i]]
                hits = (stretch >= last[i] + silence_ms) & (stretch // DAY_MS == last[i] // DAY_MS)
                if hits.any():
                    found.append((symbol, last[i], deal[starts[i] + hits.argmax()]))
        which, last, deals = (pa.array(column, pa.int64()) for column in (zip(*found, strict=True) if found else ([], [], [])))
        return pa.Table.from_arrays([symbols.take(which), last, deals], ["symbol", "last_ms", "alert_deal_id"])

    partitions = int(deals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, because the ranges must stay the same wherever they are used.
    deals = cut_lineage(deals.repartitionByRange(partitions, "deal_id").withColumn("part", F.spark_partition_id()))
    in_order = Window.partitionBy("symbol").orderBy("part")
    last = deals.groupBy("symbol", "part").agg(F.max("ts_ms").alias("last_ms"))
    last = last.unionByName(before.withColumn("part", F.lit(-1)))
    until = F.coalesce(F.lead("part").over(in_order), F.lit(partitions - 1))
    last = last.select("symbol", "part", until.alias("until"), F.max("last_ms").over(in_order).alias("ts_ms")).where("part < until")
    carried = last.select("symbol", "ts_ms", F.explode(F.sequence(F.col("part") + 1, "until")).alias("part"))
    rows = deals.unionByName(carried, allowMissingColumns=True).repartition(partitions, "part")
    return rows.groupBy("part").applyInArrow(search, ALERTS).groupBy("symbol", "last_ms").agg(F.min("alert_deal_id").alias("alert_deal_id"))


def silence_alert_stream(
    spark: SparkSession,
    source: str,
    out: str,
    file_glob: str | None = None,
    silence_ms: int = 1_800_000,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """One row in ``<out>/alerts`` for every last moment that stays an instrument's last for too long.

    Files must arrive in ascending order of deal numbers.  ``<out>/last`` keeps each instrument's last moment after
    every micro-batch.  Both tables are written by micro-batch, and a batch reads only earlier ones, so a replayed
    batch writes the same rows again.
    """
    deals = with_moment_ms(table_stream(spark, source, TICKS_SCHEMA, file_glob, max_files)).where("ts_ms IS NOT NULL")

    def earlier(name: str, ddl: str, batch_id: int) -> DataFrame:
        if not path_exists(spark, f"{out}/{name}"):
            return spark.createDataFrame([], f"{ddl}, batch bigint")
        return spark.read.schema(f"{ddl}, batch bigint").parquet(f"{out}/{name}").where(F.col("batch") < batch_id)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = cut_lineage(batch.distinct())
        if new.isEmpty():
            return
        last = earlier("last", LAST, batch_id)
        last = last.where(F.col("batch") == F.lit(last.agg(F.max("batch")).first()[0])).drop("batch")
        alerts = silences(new, last, silence_ms).join(earlier("alerts", ALERTS, batch_id), ["symbol", "last_ms"], "left_anti")
        write_batch(alerts.withColumn("batch", F.lit(batch_id).cast("long")), f"{out}/alerts")
        now = last.unionByName(new.select("symbol", F.col("ts_ms").alias("last_ms"))).groupBy("symbol").agg(F.max("last_ms").alias("last_ms"))
        write_batch(cut_lineage(now.coalesce(1).withColumn("batch", F.lit(batch_id).cast("long"))), f"{out}/last")

    return start_merging(deals.select("deal_id", "symbol", "ts_ms"), f"{out}/checkpoint", sink, "append", available_now)


def silence_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that :func:`silence_alert_stream` has raised under ``out`` so far."""
    if not path_exists(spark, f"{out}/alerts"):
        return spark.createDataFrame([], "symbol string, last_moment string, alert_deal_id bigint")
    alerts = spark.read.schema(ALERTS).parquet(f"{out}/alerts")
    return alerts.select("symbol", format_moment("last_ms").alias("last_moment"), "alert_deal_id")


def silent_instrument_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the trade table through :func:`silence_alert_stream`: half an hour without a deal while others trade."""
    out = run_folder(spark, "silent_instrument_alerts")
    drain(silence_alert_stream(spark, table_path(base, "ticks"), out))
    return silence_alerts(spark, out)
