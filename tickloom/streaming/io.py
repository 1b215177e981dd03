"""Streaming sources and keyed sinks.

Sources are folders where new Parquet files land, read with the table's fixed
schema; Spark's file-source log records which files each micro-batch took, so
a restart neither skips nor rereads a file.

The keyed sink is a Parquet table partitioned by a column (a day, or a hash
bucket of the key).  Each micro-batch carries the *current* values of the keys
it changed, so merging is "replace these keys": for every partition the batch
touches, the old rows of those keys are dropped, the new rows added, and the
partitions are overwritten together.  Replaying a batch after a failure
writes the same partitions again, which makes the sink exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.session import cut_lineage
from tickloom.sources.writers import gathered_by

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``folder``, sub-folders included (optionally only names matching ``file_glob``).

    ``folder`` may also be a stored table's own path, be it one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so state larger than executor memory spills to disk.

    A query copies the session's settings when it starts; the caller's own
    setting is back afterwards.  State is still saved in the query's
    checkpoint folder.
    """
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def start_merging(
    df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str, available_now: bool
) -> StreamingQuery:
    """Start a query whose micro-batches go to ``sink`` with their number; it drains what is there, or runs on."""
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with disk_backed_state(df.sparkSession):
        return w.start()


def drain(query: StreamingQuery) -> None:
    """Wait until a query has ended, and raise what ended it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def key_bucket(cols: list[str], buckets: int) -> Column:
    """A stable partition number for keys with no natural day."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def upsert(batch: DataFrame, table: str, keys: list[str], partition: str) -> None:
    """Merge ``batch`` into the Parquet table at ``table``: its rows replace existing rows with the same ``keys``."""
    spark = batch.sparkSession
    # The batch is read twice (its partition values, then the merge); persist
    # it for the length of the call, as foreachBatch sinks usually do.
    batch = batch.persist()
    try:
        parts = [r[0] for r in batch.select(partition).distinct().collect()]
        if not parts:
            return
        rows = batch
        if path_exists(spark, table):
            old = spark.read.schema(batch.schema).parquet(table).where(F.col(partition).isin(parts))
            rows = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
            # Rows read from the partitions about to be overwritten must be
            # materialised first.
            rows = cut_lineage(rows)
        (
            gathered_by(rows, partition)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(table)
        )
    finally:
        batch.unpersist()


def store_new_rows(batch: DataFrame, store: str, key: str, day: str, batch_id: int) -> DataFrame:
    """Append the batch's rows whose ``key`` is not stored yet; return them (materialised).

    The store is partitioned by ``day`` and micro-batch, so the check reads
    only the days the batch touches.  Rows stored under this same batch id are
    ignored by the check and its partition is overwritten, so a replayed batch
    stores exactly the same rows again.  Rows sharing a key must be identical
    copies.
    """
    spark = batch.sparkSession
    rows = batch.distinct()
    days = [r[0] for r in rows.select(day).distinct().collect()]
    if path_exists(spark, store):
        seen = (
            spark.read.schema(_with_batch(rows.schema))
            .parquet(store)
            .where(F.col(day).isin(days) & (F.col("batch") != batch_id))
            .select(key)
        )
        rows = rows.join(seen, key, "left_anti")
    rows = cut_lineage(rows.withColumn("batch", F.lit(batch_id).cast("long")))
    write_batch(rows, store, day)
    return rows.drop("batch")


def write_batch(rows: DataFrame, store: str, day: str | None = None) -> None:
    """Write one micro-batch's own partitions; a replay writes the same ones again."""
    if day is not None:
        rows = gathered_by(rows, day)
    parts = ["batch"] if day is None else [day, "batch"]
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(store)


def store_first_rows(batch: DataFrame, root: str, key: str, order: list[str], day: str, batch_id: int) -> None:
    """Keep, for every ``key`` ever seen, the row with the smallest ``order`` values, whatever the arrival order.

    Nothing stored is rewritten.  ``<root>/rows`` gains the batch's rows that
    are new or come before the stored row of their key, and
    ``<root>/replaced`` names the rows they replace; :func:`read_first_rows`
    leaves those out.  Stored rows are looked up by key range, which Parquet
    statistics narrow when keys grow with time.  The batch holds one row a key.
    """
    spark = batch.sparkSession
    batch = cut_lineage(batch.withColumn("batch", F.lit(batch_id).cast("long")))
    lowest, highest = batch.agg(F.min(key), F.max(key)).first()
    if lowest is None:
        return
    schema = StructType([f for f in batch.schema.fields if f.name != "batch"])
    held = read_first_rows(spark, root, schema, key, order, before=batch_id)
    held = held.where(F.col(key).between(lowest, highest)).select(key, F.struct(*order).alias("_held"))
    rows = batch.join(held, key, "left").where(F.col("_held").isNull() | (F.struct(*order) < F.col("_held")))
    rows = cut_lineage(rows)
    write_batch(rows.where(F.col("_held").isNotNull()).select(key, "_held.*", "batch"), f"{root}/replaced")
    write_batch(rows.drop("_held"), f"{root}/rows", day)


def read_first_rows(
    spark: SparkSession, root: str, schema: StructType, key: str, order: list[str], before: int | None = None
) -> DataFrame:
    """The rows that :func:`store_first_rows` keeps (optionally only from micro-batches below ``before``)."""
    if not path_exists(spark, f"{root}/rows"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(_with_batch(schema)).parquet(f"{root}/rows")
    names = [key, *order]
    replaced = spark.read.schema(_with_batch(StructType([schema[n] for n in names]))).parquet(f"{root}/replaced")
    if before is not None:
        rows, replaced = rows.where(F.col("batch") < before), replaced.where(F.col("batch") < before)
    return rows.join(replaced.select(*names), names, "left_anti").select(*schema.names)


def read_stored(spark: SparkSession, store: str, schema: StructType, day: str, days: list) -> DataFrame:
    """Stored rows of the given days (partition-pruned)."""
    return spark.read.schema(_with_batch(schema)).parquet(store).where(F.col(day).isin(days)).drop("batch")


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch", LongType())])
