"""Parsing cluster job logs: counters, wall time and run status.

A run log holds job blocks introduced by ``Counters: <n>`` lines, with
tab-indented counter groups and ``name=value`` counter lines, and ends with
the shell's ``real``/``user``/``sys`` timing lines.  Everything is plain
column expressions; only the per-file counter block numbering needs a window,
partitioned by log file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.text import strip_trailing_cr

# Counter lines that add up to a run's task time and its storage traffic.
TASK_TIME_COUNTERS = [
    "Total time spent by all map tasks (ms)=",
    "Total time spent by all reduce tasks (ms)=",
]
IO_COUNTERS = [
    "FILE: Number of bytes read=",
    "FILE: Number of bytes written=",
    "WASB: Number of bytes read=",
    "WASB: Number of bytes written=",
]

REAL_LINE = r"^real\t([0-9]+)m([0-9]+(?:\.[0-9]+)?)s\z"


def clean_lines(logs: DataFrame, line: str = "line") -> DataFrame:
    """Drop one trailing CR from every line (as ``text``)."""
    return logs.withColumn("text", strip_trailing_cr(line))


def value_after(text: Column | str, marker: str) -> Column:
    """The integer right after ``marker`` on a line containing it, else null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(
        t.contains(marker),
        F.regexp_extract(t, _quote(marker) + r"([0-9]+)", 1).try_cast("long"),
    )


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def _quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def sum_of_counters(text: str, markers: list[str]) -> Column:
    """Per line, the sum of the values of all ``markers`` it carries (0 when none)."""
    return sum((F.coalesce(value_after(text, m), F.lit(0)) for m in markers), F.lit(0))


def wall_seconds(text: str = "text") -> Column:
    """Seconds of a ``real<TAB><m>m<s>s`` line, null on any other line."""
    t = F.col(text)
    ok = t.rlike(REAL_LINE)
    return F.when(
        ok,
        F.regexp_extract(t, REAL_LINE, 1).cast("double") * 60 + F.regexp_extract(t, REAL_LINE, 2).cast("double"),
    )


def run_stats(logs: DataFrame, file_col: str = "log_file") -> DataFrame:
    """Per log file: ``task_ms``, ``io_bytes`` and ``wall_s`` (the last ``real`` line)."""
    c = clean_lines(logs)
    return c.groupBy(file_col).agg(
        F.sum(sum_of_counters("text", TASK_TIME_COUNTERS)).cast("long").alias("task_ms"),
        F.sum(sum_of_counters("text", IO_COUNTERS)).cast("long").alias("io_bytes"),
        F.max_by(wall_seconds("text"), F.when(wall_seconds("text").isNotNull(), F.col("line_no"))).alias("wall_s"),
    )


def counter_rows(logs: DataFrame, file_col: str = "log_file") -> DataFrame:
    """Every counter line of every job block: ``log_file, job, grp, name, value``.

    ``job`` numbers the ``Counters:`` lines of a file from 1; ``grp`` is the
    nearest line above starting with exactly one tab.
    """
    c = clean_lines(logs)
    is_block = c["text"].rlike(r"Counters: [0-9]+\z")
    is_group = c["text"].rlike(r"^\t[^\t]")
    counter = F.regexp_extract("text", r"^\t\t(.*)=([0-9]+)\z", 0) != ""
    w = Window.partitionBy(file_col).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    c = c.select(
        file_col,
        "line_no",
        "text",
        F.sum(is_block.cast("int")).over(w).alias("job"),
        F.last(F.when(is_group, _strip(F.col("text"))), ignorenulls=True).over(w).alias("grp"),
        counter.alias("_counter"),
    )
    m = F.regexp_extract("text", r"^\t\t(.*)=([0-9]+)\z", 1)
    v = F.regexp_extract("text", r"^\t\t(.*)=([0-9]+)\z", 2)
    return c.where(F.col("_counter") & (F.col("job") > 0)).select(
        file_col,
        F.col("job").cast("int").alias("job"),
        "grp",
        _strip(m).alias("name"),
        v.try_cast("long").alias("value"),
    )
