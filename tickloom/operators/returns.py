"""Simple returns between consecutive aligned moments of a pair.

A pair's series can be long (years of five-second buckets for two busy
instruments), and a window partitioned by the pair alone would put the whole
series in one task.  :func:`previous_row` therefore splits every series into
day chunks: the lag runs inside each (pair, day) chunk, and the first row of a
chunk takes its predecessor from the last row of the pair's previous
non-empty day, found over a table with one row per (pair, day).  The big data
is shuffled once, by (pair, day); only the per-day summary is shuffled by
pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.moments import DAY_MS


def previous_row(
    df: DataFrame,
    keys: list[str],
    t: str,
    values: list[str],
    within_day: bool = False,
    before: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_t`` and ``prev_<v>`` from the previous row by ``t`` within ``keys``.

    ``t`` must be unique within ``keys``.  The first row of each series keeps
    null ``prev_t``, unless ``before`` gives, per key, the row that precedes
    all of ``df`` (columns ``keys..., t, values...``), as when only the tail of
    a longer series is recomputed.  With ``within_day`` the series restarts
    every day.
    """
    chunk = "_chunk"
    # One explicit exchange by (key, day): the in-chunk lag, the per-chunk
    # summary and the join that carries the previous day in all read it, so
    # the input is computed and shuffled once.  ``_h`` (a hash of the key and
    # day) leads every partition and sort key: the keys themselves often start
    # with low-cardinality columns (width, shift), and a leading hash gives the
    # sorter a discriminating prefix instead of full-row comparisons.
    df = df.withColumn(chunk, F.floor(F.col(t) / F.lit(DAY_MS)).cast("long"))
    df = df.withColumn("_h", F.xxhash64(*keys, chunk))
    part = ["_h", *keys, chunk]
    df = df.repartition(*part)
    w = Window.partitionBy(*part).orderBy(t)
    lagged = df.select(
        "*",
        F.lag(t).over(w).alias("prev_t"),
        *[F.lag(v).over(w).alias(f"prev_{v}") for v in values],
    )
    if within_day:
        return lagged.drop(chunk, "_h")

    last = lagged.groupBy(*part).agg(
        F.max(t).alias("_last_t"), *[F.max_by(v, t).alias(f"_last_{v}") for v in values]
    )
    if before is not None:
        head = before.select(
            *keys, F.lit(-(1 << 62)).cast("long").alias(chunk), F.col(t).alias("_last_t"),
            *[F.col(v).alias(f"_last_{v}") for v in values],
        ).withColumn("_h", F.xxhash64(*keys, chunk))
        last = last.unionByName(head)
    wd = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(chunk)
    carry = last.select(
        *part,
        F.lag("_last_t").over(wd).alias("_carry_t"),
        *[F.lag(f"_last_{v}").over(wd).alias(f"_carry_{v}") for v in values],
    )
    joined = lagged.join(carry, on=part, how="left")
    first = F.col("prev_t").isNull()
    return joined.select(
        *[c for c in lagged.columns if c not in (chunk, "_h", "prev_t") and not c.startswith("prev_")],
        F.when(first, F.col("_carry_t")).otherwise(F.col("prev_t")).alias("prev_t"),
        *[F.when(first, F.col(f"_carry_{v}")).otherwise(F.col(f"prev_{v}")).alias(f"prev_{v}") for v in values],
    )


def pair_returns(
    aligned: DataFrame,
    keys: list[str],
    t: str = "t",
    within_day: bool = False,
    before: DataFrame | None = None,
) -> DataFrame:
    """Returns of both legs between consecutive aligned moments.

    Input: ``keys..., t, close1, close2`` with ``t`` unique per key.  Output:
    ``keys..., t, prev_t, ret1, ret2`` for every moment except a series' first.
    When either previous close is 0 the step is kept with both returns null,
    so it drops out of every statistic for both legs.
    """
    p = previous_row(aligned.select(*keys, t, "close1", "close2"), keys, t, ["close1", "close2"], within_day, before)
    p = p.where(F.col("prev_t").isNotNull())
    zero = (F.col("prev_close1") == 0) | (F.col("prev_close2") == 0)
    ret1 = (F.col("close1") - F.col("prev_close1")) / F.col("prev_close1")
    ret2 = (F.col("close2") - F.col("prev_close2")) / F.col("prev_close2")
    return p.select(
        *keys,
        t,
        "prev_t",
        F.when(~zero, ret1).alias("ret1"),
        F.when(~zero, ret2).alias("ret2"),
    )
