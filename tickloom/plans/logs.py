"""Jobs over cluster job logs (the ``job_log_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.logs import clean_lines, counter_rows, run_stats, value_after, wall_seconds
from tickloom.sources.tables import read_job_log_lines

RUN_NAME = r"result_([0-9]+)nodes_([0-9]+)reducers"


def job_log_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per run log: map plus reduce task time, local and object-store bytes, and wall-clock seconds."""
    return run_stats(read_job_log_lines(spark, base))


def job_log_counters(spark: SparkSession, base: str) -> DataFrame:
    """Every counter of every job block as a tidy row."""
    return counter_rows(read_job_log_lines(spark, base))


def job_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Input rows per second of each run: first map-input counter over wall time."""
    c = clean_lines(read_job_log_lines(spark, base))
    rec = value_after("text", "Map input records=")
    g = c.groupBy("log_file").agg(
        F.min_by(rec, F.when(rec.isNotNull(), F.col("line_no"))).alias("input_records"),
        F.max_by(wall_seconds("text"), F.when(wall_seconds("text").isNotNull(), F.col("line_no"))).alias("wall_s"),
    )
    return g.select(
        "log_file",
        "input_records",
        "wall_s",
        F.when(F.col("wall_s") != 0, F.col("input_records") / F.col("wall_s")).alias("rows_per_s"),
    )


def run_status(spark: SparkSession, base: str) -> DataFrame:
    """Flag runs that failed or are incomplete: job starts, completions, failures and the timing line."""
    c = clean_lines(read_job_log_lines(spark, base))
    t = F.col("text")
    g = c.groupBy("log_file").agg(
        F.count(F.when(t.contains("INFO mapreduce.Job: Running job:"), 1)).cast("int").alias("jobs"),
        F.count(F.when(t.endswith(" completed successfully"), 1)).cast("int").alias("completed"),
        F.count(F.when(t.contains(" failed with state FAILED"), 1)).cast("int").alias("failed"),
        F.max(wall_seconds("text").isNotNull()).alias("has_real"),
    )
    return g.select(
        "*",
        (F.col("has_real") & (F.col("failed") == 0) & (F.col("completed") == F.col("jobs"))).alias("ok"),
    )


def reducer_sweep_summary(spark: SparkSession, base: str) -> DataFrame:
    """Run times per (cluster nodes, reducers): runs, timed runs, best and mean wall time, mean task time."""
    s = run_stats(read_job_log_lines(spark, base))
    s = s.select(
        F.regexp_extract("log_file", RUN_NAME, 1).try_cast("int").alias("nodes"),
        F.regexp_extract("log_file", RUN_NAME, 2).try_cast("int").alias("reducers"),
        "wall_s",
        "task_ms",
    )
    return s.groupBy("nodes", "reducers").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("wall_s").alias("timed_runs"),
        F.min("wall_s").alias("best_wall_s"),
        F.avg("wall_s").alias("mean_wall_s"),
        F.avg("task_ms").alias("mean_task_ms"),
    )
