"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from tickloom.sources.tables import SCHEMAS

TABLES = list(SCHEMAS)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every stored table of ``base`` as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def write_table(spark, folder, name: str, rows: list[tuple]) -> None:
    """Store hand-made rows as ``<folder>/<name>.parquet`` with the table's fixed schema."""
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
