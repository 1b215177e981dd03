"""Raw text inputs: directories of text files read one row per line.

The stored tables carry line numbers.  Raw files read through Spark's text
source do not, so ``line_no`` is a number that grows along each file: it orders
a file's lines (the first line of a deal, the last timing line of a log) but
does not count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _place_in_file():
    # Where the line's block of the file begins, plus the line's place among the task's rows.  A block
    # has more bytes than lines, so later blocks of a file always get higher numbers.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.col("_metadata.file_block_start") + row


def read_text_lines(spark: SparkSession, path: str, file_col: str = "file_name") -> DataFrame:
    """``file_col, line_no, line`` for every line of every file under ``path`` (glob or folder)."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(
        F.col("_metadata.file_path").alias(file_col),
        _place_in_file().alias("line_no"),
        F.col("value").alias("line"),
    )


def read_trade_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw trade export files as ``src_file, line_no, line``."""
    return read_text_lines(spark, path, "src_file")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Job log files as ``log_file, line_no, line``."""
    return read_text_lines(spark, path, "log_file")
