"""Aligning two instruments' close series.

A pair of instruments is compared only at the moments both traded; nothing is
forward-filled.  Both joins are equi-joins on time, so the shuffle key is the
moment, not the instrument: one very active instrument contributes at most one
row per moment and cannot skew a partition.  A moment with ``m`` instruments
yields ``m(m-1)/2`` rows per shift; that growth is inherent to pairwise
statistics and is kept as small as possible by reducing trades to one close
per bucket before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def align_pairs(
    closes: DataFrame,
    keys: list[str] | None = None,
    t: str = "bucket_ms",
    close: str = "close",
) -> DataFrame:
    """Every unordered pair's closes at each shared moment.

    ``closes`` has one row per (``keys``, symbol, ``t``).  Output:
    ``keys..., symbol1, symbol2, t, close1, close2`` with ``symbol1 < symbol2``
    in binary order; a symbol is never paired with itself.
    """
    keys = list(keys or [])
    left = closes.select(*keys, F.col("symbol").alias("symbol1"), F.col(t).alias("t"), F.col(close).alias("close1"))
    right = closes.select(*keys, F.col("symbol").alias("symbol2"), F.col(t).alias("t"), F.col(close).alias("close2"))
    return (
        left.join(right, on=[*keys, "t"], how="inner")
        .where(F.col("symbol1") < F.col("symbol2"))
        .select(*keys, "symbol1", "symbol2", "t", "close1", "close2")
    )


def signed_shifts(shifts: list[int]) -> list[int]:
    """``[0, 1, 2]`` → ``[-2, -1, 0, 1, 2]``: each requested shift in both directions, once."""
    return sorted({s for k in shifts for s in (int(k), -int(k))})


def align_pairs_lagged(
    closes: DataFrame,
    shifts: list[int],
    width: str = "width_ms",
    t: str = "bucket_ms",
    close: str = "close",
    keys: list[str] | None = None,
) -> DataFrame:
    """Pair ``symbol1`` at ``t`` with ``symbol2`` at ``t - k*width`` for each signed shift ``k``.

    Positive ``k`` means ``symbol2`` leads.  ``shifts`` are the signed shifts
    to compute (see :func:`signed_shifts`).  All widths and shifts are columns
    of one plan: the right side is exploded over the shifts and moved by
    ``k*width``, then equi-joined on ``(width, t)``.

    When the shifts are symmetric, only ``k >= 0`` is joined: a joined row
    with ``symbol1 > symbol2`` at shift ``k`` is the row of the swapped pair at
    shift ``-k`` (moved back by ``k*width``), so the exploded side and the join
    work are halved while the output is unchanged.

    Output: ``keys..., width, shift, symbol1, symbol2, t, close1, close2`` where
    ``t`` is ``symbol1``'s moment.
    """
    keys = list(keys or [])
    ks = sorted({int(k) for k in shifts})
    symmetric = ks == sorted({-k for k in ks})
    joined_ks = [k for k in ks if k >= 0] if symmetric else ks
    left = closes.select(
        *keys, width, F.col("symbol").alias("symbol1"), F.col(t).alias("t"), F.col(close).alias("close1")
    )
    right = (
        closes.select(*keys, width, F.col("symbol").alias("symbol2"), F.col(t).alias("_u"), F.col(close).alias("close2"))
        .withColumn("shift", F.explode(F.array(*[F.lit(k) for k in joined_ks])))
        .withColumn("t", F.col("_u") + F.col("shift").cast("long") * F.col(width))
    )
    joined = left.join(right, on=[*keys, width, "t"], how="inner")
    cols = [*keys, width, "shift", "symbol1", "symbol2", "t", "close1", "close2"]
    if not symmetric:
        return joined.where(F.col("symbol1") < F.col("symbol2")).select(*cols)
    forward = F.col("symbol1") < F.col("symbol2")
    joined = joined.where(forward | ((F.col("symbol1") > F.col("symbol2")) & (F.col("shift") > 0)))
    swap = ~forward
    return joined.select(
        *keys,
        width,
        F.when(swap, -F.col("shift")).otherwise(F.col("shift")).alias("shift"),
        F.when(swap, F.col("symbol2")).otherwise(F.col("symbol1")).alias("symbol1"),
        F.when(swap, F.col("symbol1")).otherwise(F.col("symbol2")).alias("symbol2"),
        F.when(swap, F.col("_u")).otherwise(F.col("t")).alias("t"),
        F.when(swap, F.col("close2")).otherwise(F.col("close1")).alias("close1"),
        F.when(swap, F.col("close1")).otherwise(F.col("close2")).alias("close2"),
    )


def symbol_codes(closes: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Dictionary ``symbol, code``: dense integers in binary string order.

    Pair pipelines sort and shuffle tens of rows per close; carrying two small
    integers instead of two strings makes those sorts and hashes cheaper.
    ``code1 < code2`` exactly when ``symbol1 < symbol2``.  The dictionary has
    one row per instrument, so ranking it in one partition is cheap.
    """
    distinct = closes.select(symbol).distinct()
    return distinct.select(symbol, F.dense_rank().over(Window.orderBy(symbol)).cast("int").alias("code"))


def encode_symbols(closes: DataFrame, codes: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Replace ``symbol`` by its integer code."""
    return closes.join(codes, symbol).drop(symbol).withColumnRenamed("code", symbol)


def decode_pairs(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Turn ``symbol1``/``symbol2`` codes back into symbols (columns keep their order)."""
    c1 = codes.select(F.col("code").alias("symbol1"), F.col("symbol").alias("_s1"))
    c2 = codes.select(F.col("code").alias("symbol2"), F.col("symbol").alias("_s2"))
    out = df.join(c1, "symbol1").join(c2, "symbol2")
    return out.select(
        *[F.col("_s1").alias(c) if c == "symbol1" else F.col("_s2").alias(c) if c == "symbol2" else F.col(c) for c in df.columns]
    )
