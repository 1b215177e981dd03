"""Pearson coefficients, regressions and rankings over pair returns.

The moments are Spark's own mergeable aggregates (``covar_pop``,
``var_pop``): partial results are combined before the shuffle, so a pair with
millions of steps costs one row per map task on the wire.  ``corr`` is not
used because it raises a division by zero on a constant series under ANSI
mode; the coefficient is formed from the moments instead and only for series
with non-zero variance on both legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import clamp


def return_moments(returns: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., n_returns, cov, var1, var2, mean1, mean2`` over steps with both returns."""
    r = returns.where(F.col("ret1").isNotNull() & F.col("ret2").isNotNull())
    return r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.covar_pop("ret1", "ret2").alias("cov"),
        F.var_pop("ret1").alias("var1"),
        F.var_pop("ret2").alias("var2"),
        F.avg("ret1").alias("mean1"),
        F.avg("ret2").alias("mean2"),
    )


def pearson(returns: DataFrame, keys: list[str], min_returns: int = 2) -> DataFrame:
    """Population Pearson coefficient per group, clamped to [-1, 1].

    Keeps groups with at least ``min_returns`` steps and non-zero variance on
    both legs.  Output: ``keys..., corr, n_returns``.
    """
    return pearson_from_moments(return_moments(returns, keys), keys, min_returns)


def lagged_regression(moments: DataFrame, keys: list[str], min_returns: int = 20) -> DataFrame:
    """Least-squares fit ``ret1 = alpha + beta * ret2`` per group, from the moments of its returns.

    ``beta = cov / var(ret2)``, ``alpha = mean(ret1) - beta * mean(ret2)``,
    ``r2`` the squared Pearson coefficient (null when ``var(ret1)`` is 0).
    Keeps groups with ``n >= min_returns`` and ``var(ret2) > 0``.
    """
    m = moments.where((F.col("n_returns") >= min_returns) & (F.col("var2") > 0))
    beta = F.col("cov") / F.col("var2")
    r = clamp(F.col("cov") / F.sqrt(F.col("var1") * F.col("var2")))
    return m.select(
        *keys,
        (F.col("mean1") - beta * F.col("mean2")).alias("alpha"),
        beta.alias("beta"),
        F.when(F.col("var1") > 0, r * r).alias("r2"),
        F.col("n_returns").alias("n"),
    )


def rank_correlations(df: DataFrame, tie_keys: list[str]) -> DataFrame:
    """Total order by absolute coefficient, descending, ties broken by ``tie_keys``."""
    return df.orderBy(F.abs("corr").desc(), *tie_keys)


def top_k_per_group(df: DataFrame, group: list[str], k: int, tie_keys: list[str]) -> DataFrame:
    """The ``k`` largest ``|corr|`` per group with ``rank`` 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.abs("corr").desc(), *tie_keys)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def best_shift(df: DataFrame, keys: list[str], shift: str = "shift") -> DataFrame:
    """Per group the shift of largest ``|corr|`` (ties: smaller ``|shift|``, then smaller shift).

    Output: ``keys..., best_shift, best_corr, zero_corr`` where ``zero_corr``
    is the coefficient at shift 0 or null.  Groups are tiny (one row per
    shift), so one aggregation with a struct ordering key suffices.
    """
    order = F.struct(-F.abs("corr"), F.abs(shift), F.col(shift))
    return df.groupBy(*keys).agg(
        F.min_by(F.col(shift), order).alias("best_shift"),
        F.min_by(F.col("corr"), order).alias("best_corr"),
        F.max(F.when(F.col(shift) == 0, F.col("corr"))).alias("zero_corr"),
    )


def partial_moments(returns: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable moments per group: ``n, mean1, mean2, m2_1, m2_2, c12`` (sums of squared deviations)."""
    m = return_moments(returns, keys)
    n = F.col("n_returns")
    return m.select(
        *keys,
        n.alias("n"),
        "mean1",
        "mean2",
        (F.col("var1") * n).alias("m2_1"),
        (F.col("var2") * n).alias("m2_2"),
        (F.col("cov") * n).alias("c12"),
    )


def merge_moments(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial moments of disjoint parts into ``keys..., n_returns, cov, var1, var2``.

    Uses the parallel update of Chan et al.: sums of squared deviations from
    each part's mean plus each part's weight times its mean's squared offset
    from the overall mean.  Two aggregations over the partials (one row per
    part), never over the underlying steps.
    """
    p = partials.where(F.col("n") > 0)
    totals = p.groupBy(*keys).agg(
        F.sum("n").alias("_n"),
        (F.sum(F.col("n") * F.col("mean1")) / F.sum("n")).alias("_mu1"),
        (F.sum(F.col("n") * F.col("mean2")) / F.sum("n")).alias("_mu2"),
    )
    j = p.join(totals, keys)
    d1 = F.col("mean1") - F.col("_mu1")
    d2 = F.col("mean2") - F.col("_mu2")
    g = j.groupBy(*keys, "_n").agg(
        F.sum(F.col("m2_1") + F.col("n") * d1 * d1).alias("_s1"),
        F.sum(F.col("m2_2") + F.col("n") * d2 * d2).alias("_s2"),
        F.sum(F.col("c12") + F.col("n") * d1 * d2).alias("_s12"),
    )
    n = F.col("_n")
    return g.select(
        *keys,
        n.alias("n_returns"),
        (F.col("_s12") / n).alias("cov"),
        (F.col("_s1") / n).alias("var1"),
        (F.col("_s2") / n).alias("var2"),
    )


def pearson_from_moments(moments: DataFrame, keys: list[str], min_returns: int = 2) -> DataFrame:
    """``keys..., corr, n_returns`` from moments of returns, with the rules of :func:`pearson`."""
    m = moments.where((F.col("n_returns") >= min_returns) & (F.col("var1") > 0) & (F.col("var2") > 0))
    return m.select(*keys, clamp(F.col("cov") / F.sqrt(F.col("var1") * F.col("var2"))).alias("corr"), "n_returns")
