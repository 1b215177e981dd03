"""Every row of one symbol beside the last known row of every other symbol.

Joining each row with the latest earlier row of ``m`` other symbols makes
``m`` rows of every row, and no equality to join on.  So nothing is joined row
by row: time is cut into slices, each slice also gets the row that every
symbol had last before it, and a task looks up the last known rows of its
slice by binary search.  One row per slice and pair of symbols leaves the
task, already aggregated.

A slice holds all symbols, so a dominant instrument does not skew the work.
Days are cut so that the busiest day's slices have about a given number of
rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.moments import DAY_MS
from tickloom.session import cut_lineage

#: Rows that a slice has at most if trading is even; a task holds one slice.
SLICE_ROWS = 250_000
MERGE = {"sum": F.sum, "min": F.min, "max": F.max}

#: The columns of some rows by name, as arrays of equal length.
Rows = dict[str, np.ndarray]


def with_last_before(rows: DataFrame, a_day: int, last_day: int | None) -> DataFrame:
    """``rows`` by ``slice``, and for every later slice the row that each symbol had last, marked ``carried``.

    A row is carried up to its symbol's next slice with rows, to slices that have any rows, and not beyond
    ``last_day`` or, if that is null, its own day.
    """
    values = [c for c in rows.columns if c != "symbol"]
    day, of_day = F.floor(F.col("t") / DAY_MS), F.floor(F.pmod("t", F.lit(DAY_MS)) * a_day / DAY_MS)
    rows = rows.withColumn("slice", (day * a_day + of_day).cast("long"))
    last = rows.groupBy("symbol", "slice").agg(F.max_by(F.struct(*values), "t").alias("row"))
    following = F.lead("slice").over(Window.partitionBy("symbol").orderBy("slice"))
    until = F.floor(F.col("slice") / a_day) if last_day is None else F.lit(last_day)
    end = until * a_day + a_day - 1
    last = last.select("symbol", "row", "slice", F.least(following, end).cast("long").alias("until")).where("slice < until")
    carried = last.select("symbol", "row.*", F.explode(F.sequence(F.col("slice") + 1, "until")).alias("slice"))
    carried = carried.join(rows.select("slice").distinct(), "slice", "left_semi")
    return rows.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))


def compare_with_last_known(
    rows: DataFrame,
    measure: Callable[[Rows, Rows], tuple[np.ndarray, dict[str, np.ndarray]]],
    merge: dict[str, str],
    within_day: bool = False,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """``day, symbol, other_symbol`` and the measures, for pairs of symbols with at least one measured row.

    ``rows`` has one row per (``symbol``, ``t``) and numeric columns beside them.  For every pair of symbols
    ``measure`` gets the rows of the one and, in equal order, the last row of the other with a ``t`` not later.
    Both also have ``code``, a number that orders symbols.  It returns which rows count and their measures, which
    are merged by the rule that ``merge`` names: ``sum``, ``min`` or ``max``.  ``day`` counts from 1970.
    """
    # Read for the day counts, the rows of slices and what is carried between them.
    rows = cut_lineage(rows)
    names = [c for c in rows.columns if c != "symbol"]
    days = rows.groupBy(F.floor(F.col("t") / DAY_MS).alias("day")).count()
    busiest, last_day, n_days = days.agg(F.max("count"), F.max("day"), F.count("day")).first()
    a_day = max(1, -(-(busiest or 0) // slice_rows))

    def cell(key: tuple, table: pa.Table) -> pa.Table:
        reduce = {"sum": np.add, "min": np.minimum, "max": np.maximum}
        symbols = pa.array(sorted(table["symbol"].unique().to_pylist()), table["symbol"].type)
        code = pc.index_in(table["symbol"], symbols).to_numpy()
        order = np.lexsort((table["t"].to_numpy(), code))
        held = {name: table[name].to_numpy()[order] for name in names} | {"code": code[order]}
        edges = np.searchsorted(held["code"], np.arange(len(symbols) + 1))
        new = np.flatnonzero(~table["carried"].to_numpy()[order])
        own = {name: values[new] for name, values in held.items()}
        found = []
        for other in range(len(symbols)):
            first, last = edges[other], edges[other + 1]
            at = first - 1 + np.searchsorted(held["t"][first:last], own["t"], side="right")
            known = np.flatnonzero(at >= first)
            left, at = {name: values[known] for name, values in own.items()}, at[known]
            counts, measures = measure(left, {name: values[at] for name, values in held.items()})
            counts = np.flatnonzero(counts)
            if len(counts):
                one = left["code"][counts]
                runs = np.flatnonzero(np.diff(one, prepend=-1))
                results = [reduce[how].reduceat(measures[name][counts], runs) for name, how in merge.items()]
                found.append((one[runs], np.full(len(runs), other), *results))
        columns = [np.concatenate(part) for part in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * (2 + len(merge))
        day = np.full(len(columns[0]), key[0].as_py() // a_day)
        pairs = [symbols.take(pa.array(c, pa.int64())) for c in columns[:2]]
        results = [pa.array(c, pa.float64()) for c in columns[2:]]
        return pa.Table.from_arrays([pa.array(day, pa.int64()), *pairs, *results], ["day", "symbol", "other_symbol", *merge])

    schema = "day long, symbol string, other_symbol string, " + ", ".join(f"{name} double" for name in merge)
    # A fixed number of partitions: the rows are few for the work they cause, so merging by size would idle cores.
    # With one for every slice at least, a task sorts few slices however many there are.
    partitions = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_days * a_day)
    held = with_last_before(rows, a_day, None if within_day else last_day or 0).repartition(partitions, "slice")
    by_slice = held.groupBy("slice").applyInArrow(cell, schema)
    return by_slice.groupBy("day", "symbol", "other_symbol").agg(*(MERGE[how](name).alias(name) for name, how in merge.items()))
