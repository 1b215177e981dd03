"""A broker's reports of its deals matched with the exchange's, while both feeds arrive.

A report can come before its deal, hours after it, or never have one, and what
has arrived must never be wrong for good.  A join of two streams would have to
drop late rows or keep all of both sides in memory.  Here both feeds are one
stream of rows; each micro-batch stores its new rows by day and joins them with
the stored rows of the other side, reading only the days within reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.moments import DAY_MS
from tickloom.operators.trades import with_moment_ms
from tickloom.session import run_folder
from tickloom.sources.tables import BROKER_FILLS_SCHEMA, TICKS_SCHEMA, table_path
from tickloom.streaming.io import drain, path_exists, read_stored, start_merging, store_new_rows, table_stream, upsert

#: How long after its deal a report can come.
REACH_MS = 600_000
DEALS = "deal_id bigint, deal_ms bigint, deal_price double, deal_volume int, day bigint"
FILLS = "fill_id bigint, deal_id bigint, ts_ms bigint, price double, volume int, day bigint"
MATCHES = "fill_id bigint, deal_id bigint, matched boolean, delay_ms bigint, same_price boolean, same_volume boolean, day bigint"


def compared(fills: DataFrame, deals: DataFrame, how: str) -> DataFrame:
    """``MATCHES`` rows of ``fills`` joined with those ``deals`` that they can belong to."""
    near = (fills["deal_id"] == deals["deal_id"]) & (F.col("ts_ms") - F.col("deal_ms")).between(0, REACH_MS)
    matched = F.col("deal_ms").isNotNull()
    return fills.join(deals.drop("day"), near, how).select(
        "fill_id",
        fills["deal_id"],
        matched.alias("matched"),
        (F.col("ts_ms") - F.col("deal_ms")).alias("delay_ms"),
        F.when(matched, F.col("price").eqNullSafe(F.col("deal_price"))).alias("same_price"),
        F.when(matched, F.col("volume").eqNullSafe(F.col("deal_volume"))).alias("same_volume"),
        "day",
    )


def fill_matching_stream(
    spark: SparkSession,
    fills_source: str,
    deals_source: str,
    out: str,
    fills_glob: str | None = None,
    deals_glob: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """One row per report in ``<out>/table``, unmatched until its deal has arrived.

    A report without a valid moment is left out.  Reports and deals are stored once by number under ``<out>/fills``
    and ``<out>/deals``, so copies and replayed batches change nothing.
    """
    fills, deals = (
        with_moment_ms(table_stream(spark, source, schema, glob, max_files)).where("ts_ms IS NOT NULL")
        for source, schema, glob in ((fills_source, BROKER_FILLS_SCHEMA, fills_glob), (deals_source, TICKS_SCHEMA, deals_glob))
    )
    columns = ["fill_id", "deal_id", "ts_ms", "price", "volume"]
    both = fills.select(*columns).unionByName(deals.select(*columns[1:]), allowMissingColumns=True)
    both = both.withColumn("day", F.floor(F.col("ts_ms") / DAY_MS))
    fill_schema, deal_schema = (spark.createDataFrame([], ddl).schema for ddl in (FILLS, DEALS))

    def stored_near(store: str, schema, rows: DataFrame, *days_off: int) -> DataFrame:
        days = {row[0] + off for row in rows.select("day").distinct().collect() for off in days_off}
        if not days or not path_exists(spark, store):
            return spark.createDataFrame([], schema)
        return read_stored(spark, store, schema, "day", sorted(days)).select(*schema.names)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new_fills = store_new_rows(batch.where("fill_id IS NOT NULL"), f"{out}/fills", "fill_id", "day", batch_id)
        new_deals = batch.where("fill_id IS NULL").select(
            "deal_id", *(F.col(c).alias(name) for c, name in zip(columns[2:], deal_schema.names[1:4], strict=True)), "day"
        )
        new_deals = store_new_rows(new_deals, f"{out}/deals", "deal_id", "day", batch_id)
        found = compared(new_fills, stored_near(f"{out}/deals", deal_schema, new_fills, -1, 0), "left")
        waiting = stored_near(f"{out}/fills", fill_schema, new_deals, 0, 1)
        found = found.unionByName(compared(waiting, new_deals, "inner")).distinct()
        upsert(found, f"{out}/table", ["fill_id"], "day")

    return start_merging(both, f"{out}/checkpoint", sink, "append", available_now)


def matched_fills(spark: SparkSession, out: str) -> DataFrame:
    """What :func:`fill_matching_stream` has found under ``out`` so far."""
    return spark.read.schema(MATCHES).parquet(f"{out}/table").drop("day")


def streaming_fill_matching(spark: SparkSession, base: str) -> DataFrame:
    """Stream the broker's reports and the trade table through :func:`fill_matching_stream`; one row per report."""
    out = run_folder(spark, "streaming_fill_matching")
    drain(fill_matching_stream(spark, table_path(base, "broker_fills"), table_path(base, "ticks"), out))
    return matched_fills(spark, out)
