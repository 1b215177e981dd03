"""Moments of pair returns without shuffling a row for every pair and moment.

``m`` instruments trading at one moment make ``m(m-1)/2`` pair rows for every
shift, far more than there are closes.  So the closes travel instead: symbols
are hashed into blocks, and a cell of the work is one width, one day and two
blocks.  Each close is copied to the cells that need it, once per block.  A
cell pairs its symbols at all shifts, takes returns between consecutive shared
moments, and returns one row per pair: counts, means and squared deviations,
with the first and last closes.  The step from one day to the next is added
from those few rows.  Where the returns themselves are wanted, a cell gives them out
in batches, and they are not shuffled either.

A cell holds the closes of two blocks for one day as a matrix of symbols by
moments; more blocks make it smaller and the number of copies larger.  Where
the number of instruments grows with the data, :func:`blocks_for` sets it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.moments import DAY_MS
from tickloom.functions.numbers import is_finite

#: The fewest blocks, and the symbols that a block has on average when there are more.
BLOCKS = 4
BLOCK_SYMBOLS = 64
PAIR_KEYS = ["width_ms", "shift", "symbol1", "symbol2"]
#: Pairs times moments that a cell compares at once; it bounds memory, not results.
COMPARED = 1_000_000
#: Rows that a cell hands over at once.
BATCH = 50_000
STATS = ("n", "mean1", "mean2", "m2_1", "m2_2", "c12", "first1", "first2", "last1", "last2")
#: What every row of a cell starts with.
CELL_KEYS = "width_ms long, shift int, symbol1 string, symbol2 string, day long"
DAILY = f"{CELL_KEYS}, n long, " + ", ".join(f"{name} double" for name in STATS[1:])
#: A shared moment with its closes, and the one before it on the same day.
STEPS = ("t", "before_t", "close1", "close2", "before1", "before2")
#: The first and the last shared moment of a day.
ENDS = ("t", "last_t", "close1", "close2", "last1", "last2")


def blocks_for(rows: DataFrame) -> int:
    """Blocks that keep a cell's symbols bounded however many ``rows`` have; counted approximately."""
    symbols = rows.agg(F.approx_count_distinct("symbol")).first()[0]
    return max(BLOCKS, -(-symbols // BLOCK_SYMBOLS))


def _from_cells(
    closes: DataFrame, shifts: list[int], t: str, blocks: int, found_in: Callable[..., list[np.ndarray]], columns: str
) -> DataFrame:
    """``CELL_KEYS`` and ``columns`` (all long or double) of what ``found_in`` makes of the shared moments of pairs.

    ``found_in(closes, at, first)`` gets the closes of both legs by moment, pair after pair, the moments, and where
    each pair starts.  It returns the positions that its rows stand for, followed by its columns.
    """
    shifts = sorted({int(k) for k in shifts})
    types = [(name, pa.int64() if kind == "long" else pa.float64()) for name, kind in (c.split() for c in columns.split(", "))]

    # Nested, so that it is sent to executors whole and they need no copy of this package.
    def cell(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, day, low, high = (part.as_py() for part in key)
        rows = pa.Table.from_batches(batches)
        names = pa.array(sorted(rows["symbol"].unique().to_pylist()), rows["symbol"].type)
        symbol = pc.index_in(rows["symbol"], names).to_numpy()
        moments, at = np.unique(rows["t"].to_numpy(), return_inverse=True)
        close = np.full((len(names), len(moments)), np.nan)
        close[symbol, at] = rows["close"].to_numpy()
        traded = np.zeros(close.shape, bool)
        traded[symbol, at] = True
        block = np.zeros(len(names), np.int64)
        block[symbol] = rows["block"].to_numpy()
        one, two = np.triu_indices(len(names), 1)
        if low != high:
            one, two = one[block[one] != block[two]], two[block[one] != block[two]]

        for shift in shifts:
            wanted = moments - shift * width
            other = np.minimum(np.searchsorted(moments, wanted), len(moments) - 1)
            own = np.flatnonzero((moments // DAY_MS == day) & (moments[other] == wanted))
            other = other[own]
            left, right = traded[:, own], traded[:, other]
            chunk = max(1, COMPARED // max(1, len(own)))
            for i in range(0, len(one), chunk):
                a, b = one[i : i + chunk], two[i : i + chunk]
                pair, moment = np.nonzero(left[a] & right[b])
                if not len(pair):
                    continue
                c = np.stack([close[a[pair], own[moment]], close[b[pair], other[moment]]])
                place, *found = found_in(c, moments[own[moment]], np.flatnonzero(np.diff(pair, prepend=-1)))
                ones = np.ones(len(place), np.int64)
                made = pa.RecordBatch.from_pydict(
                    {
                        "width_ms": pa.array(width * ones),
                        "shift": pa.array(shift * ones, pa.int32()),
                        "symbol1": names.take(pa.array(a[pair[place]])),
                        "symbol2": names.take(pa.array(b[pair[place]])),
                        "day": pa.array(day * ones),
                        **{name: pa.array(values, kind) for (name, kind), values in zip(types, found, strict=True)},
                    }
                )
                yield from (made.slice(k, BATCH) for k in range(0, made.num_rows, BATCH))

    reach = F.col("width_ms") * max(abs(k) for k in shifts)
    day_of = lambda moment: F.floor(moment / F.lit(DAY_MS)).cast("long")
    cells = ["width_ms", "day", "low", "high"]
    copies = (
        closes.where(F.col("symbol").isNotNull() & F.col(t).isNotNull())
        .select(
            F.col("width_ms").cast("long"),
            "symbol",
            F.col(t).alias("t"),
            F.col("close").cast("double"),
            F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"),
        )
        .withColumn("day", F.explode(F.sequence(day_of(F.col("t") - reach), day_of(F.col("t") + reach))))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .drop("other")
    )
    # A fixed number of partitions: the rows are few for the work they cause, so merging by size would idle cores.
    partitions = int(closes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.repartition(partitions, *cells).groupBy(*cells).applyInArrow(cell, f"{CELL_KEYS}, {columns}")


def daily_pair_moments(closes: DataFrame, shifts: list[int], t: str = "bucket_ms", blocks: int = BLOCKS) -> DataFrame:
    """One row of ``DAILY`` per (width, shift, pair, day of ``symbol1``'s moment) with a shared moment.

    ``closes`` has one row per (``width_ms``, ``symbol``, ``t``).  Shift ``k`` pairs ``symbol1`` at ``t`` with
    ``symbol2`` at ``t - k*width``.  ``m2_1``, ``m2_2`` and ``c12`` sum products of deviations from the means.
    """

    def moments_of(c: np.ndarray, at: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        """``STATS`` of each pair's closes."""
        runs, last = len(first), np.append(first[1:], c.shape[1]) - 1
        run = np.repeat(np.arange(runs), last - first + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            r = np.diff(c) / c[:, :-1]
        # A step from a zero close is infinite or undefined and counts for neither leg.
        good = (run[1:] == run[:-1]) & np.isfinite(r).all(axis=0)
        r, run = r[:, good], run[1:][good]
        n = np.bincount(run, minlength=runs)
        total = lambda values: np.bincount(run, values, runs)
        # Deviations from a run's first return are exactly 0 for constant returns, and so is their variance.
        base = np.zeros((2, runs))
        base[:, run[::-1]] = r[:, ::-1]
        r = r - base[:, run]
        mean = np.stack([total(leg) for leg in r]) / np.maximum(n, 1)
        r = r - mean[:, run]
        squares = [total(r[0] * r[0]), total(r[1] * r[1]), total(r[0] * r[1])]
        return [first, n, *(base + mean), *squares, *c[:, first], *c[:, last]]

    return _from_cells(closes, shifts, t, blocks, moments_of, DAILY.removeprefix(f"{CELL_KEYS}, "))


def pair_steps(closes: DataFrame, t: str = "t", blocks: int = BLOCKS) -> DataFrame:
    """Each pair's shared moments, but for its first, with the shared moment before: ``symbol1, symbol2``, ``STEPS``.

    ``closes`` has one row per (``symbol``, ``t``).  Steps within a day come straight from the cells.  Those from one
    day to the next are made from one row per pair and day.  A null close comes back as NaN.
    """
    typed = lambda names: ", ".join(f"{name} {'long' if name.endswith('t') else 'double'}" for name in names)

    def steps_of(c: np.ndarray, at: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        later = np.delete(np.arange(len(at)), first)
        return [later, at[later], at[later - 1], *c[:, later], *c[:, later - 1]]

    def ends_of(c: np.ndarray, at: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        last = np.append(first[1:], len(at)) - 1
        return [first, at[first], at[last], *c[:, first], *c[:, last]]

    # Unshifted, so the width does not matter.
    closes = closes.withColumn("width_ms", F.lit(1))
    within = _from_cells(closes, [0], t, blocks, steps_of, typed(STEPS))
    days = _from_cells(closes, [0], t, blocks, ends_of, typed(ENDS))
    before = Window.partitionBy("symbol1", "symbol2").orderBy("day")
    between = days.select(
        "*", *(F.lag(last).over(before).alias(name) for last, name in (("last_t", "before_t"), ("last1", "before1"), ("last2", "before2")))
    ).where(F.col("before_t").isNotNull())
    columns = ["symbol1", "symbol2", *STEPS]
    return within.select(*columns).unionByName(between.select(*columns))


def pair_moments(
    closes: DataFrame, shifts: list[int], t: str = "bucket_ms", within_day: bool = False, blocks: int = BLOCKS
) -> DataFrame:
    """Moments of the returns of every pair between consecutive shared moments, per width and signed shift.

    Output: ``width_ms, shift, symbol1, symbol2, n_returns, cov, var1, var2, mean1, mean2`` (population
    moments), and ``day`` (days since 1970) if ``within_day``, when no return spans two days.
    """
    daily = daily_pair_moments(closes, shifts, t, blocks)
    n = F.col("n")
    if within_day:
        return daily.where(n > 0).select(
            *PAIR_KEYS, "day", n.alias("n_returns"), (F.col("c12") / n).alias("cov"),
            (F.col("m2_1") / n).alias("var1"), (F.col("m2_2") / n).alias("var2"), "mean1", "mean2",
        )
    return merge_days(daily, PAIR_KEYS)


def merge_days(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Moments of all returns of the days of each of ``keys``, from rows of :func:`daily_pair_moments`.

    The steps between consecutive days are added.  Output: ``keys, n_returns, cov, var1, var2, mean1, mean2``.
    """
    n = F.col("n")
    pair = Window.partitionBy(*keys)
    last = {leg: F.lag(f"last{leg}").over(pair.orderBy("day")) for leg in "12"}
    daily = daily.select("*", last["1"].alias("before1"), last["2"].alias("before2"))
    steps = {leg: (F.col(f"first{leg}") - F.col(f"before{leg}")) / F.col(f"before{leg}") for leg in "12"}
    usable = (F.col("before1") != 0) & (F.col("before2") != 0)
    daily = daily.select("*", *(F.when(usable, step).alias(f"step{leg}") for leg, step in steps.items()))
    stepped = (is_finite("step1") & is_finite("step2")).cast("long")
    daily = daily.withColumn("stepped", stepped)
    # Deviations are taken from one return near the mean, so constant series keep a variance of exactly 0.
    near = {
        leg: F.max(F.greatest(F.when(n > 0, F.col(f"mean{leg}")), F.when(F.col("stepped") > 0, F.col(f"step{leg}")))).over(pair)
        for leg in "12"
    }
    daily = daily.select("*", near["1"].alias("near1"), near["2"].alias("near2"))

    def total(inside, day1, day2, step1, step2):
        """Sum over the days' own returns, given as sums or means, and over the steps between days."""
        return F.sum(F.when(n > 0, inside + n * day1 * day2).otherwise(0.0) + F.when(F.col("stepped") > 0, step1 * step2).otherwise(0.0))

    d1, d2 = F.col("mean1") - F.col("near1"), F.col("mean2") - F.col("near2")
    e1, e2 = F.col("step1") - F.col("near1"), F.col("step2") - F.col("near2")
    one, none = F.lit(1.0), F.lit(0.0)
    sums = daily.groupBy(*keys).agg(
        F.sum(n + F.col("stepped")).alias("n_returns"),
        F.max("near1").alias("near1"),
        F.max("near2").alias("near2"),
        total(none, d1, one, e1, one).alias("s1"),
        total(none, d2, one, e2, one).alias("s2"),
        total(F.col("m2_1"), d1, d1, e1, e1).alias("s11"),
        total(F.col("m2_2"), d2, d2, e2, e2).alias("s22"),
        total(F.col("c12"), d1, d2, e1, e2).alias("s12"),
    )
    n = F.col("n_returns")
    mean1, mean2 = F.col("s1") / n, F.col("s2") / n
    return sums.where(n > 0).select(
        *keys,
        n,
        (F.col("s12") / n - mean1 * mean2).alias("cov"),
        (F.col("s11") / n - mean1 * mean1).alias("var1"),
        (F.col("s22") / n - mean2 * mean2).alias("var2"),
        (F.col("near1") + mean1).alias("mean1"),
        (F.col("near2") + mean2).alias("mean2"),
    )
