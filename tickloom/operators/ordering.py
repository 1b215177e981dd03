"""Running statistics along an ordering, split so no key lands in one task.

A running maximum ordered by deal number over one instrument's whole history
would put a third of the table in one window partition when one instrument
dominates.  :func:`prefix_max_before` runs it as a two-level scan: each key's
order range is cut into chunks of about ``target_rows`` rows, the running max
is taken inside each (key, chunk), and the maximum of all earlier chunks is
carried in from a table with one row per (key, chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_max_before(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    target_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``keys`` with smaller ``order``.

    ``order`` must be a unique integer within ``keys``.  Null for each key's
    first row.  The per-key range table has one row per key; the join to it
    is left to adaptive execution, which broadcasts it when its measured size
    is small and splits skewed partitions otherwise.
    """
    stats = df.groupBy(*keys).agg(
        F.min(order).alias("_lo"), F.max(order).alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    n_chunks = F.greatest(F.ceil(F.col("_n") / F.lit(target_rows)), F.lit(1))
    stats = stats.select(*keys, "_lo", (F.floor((F.col("_hi") - F.col("_lo")) / n_chunks) + 1).alias("_span"))
    d = df.join(stats, keys).withColumn(
        "_chunk", F.floor((F.col(order) - F.col("_lo")) / F.col("_span")).cast("long")
    )
    w = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inner", F.max(value).over(w))
    chunk_max = d.groupBy(*keys, "_chunk").agg(F.max(value).alias("_cmax"))
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*keys, "_chunk", F.max("_cmax").over(wc).alias("_carry"))
    d = d.join(carry, [*keys, "_chunk"], "left")
    return d.withColumn(out, F.greatest("_inner", "_carry")).drop("_lo", "_span", "_chunk", "_inner", "_carry")
