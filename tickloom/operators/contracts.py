"""Continuous price series from candles of dated futures contracts.

A contract's code is its family, a month letter and a year digit.  Trading moves
from one contract of a family to the next; the series follows it and never goes
back.  Where it changes contract, earlier prices are scaled by the ratio of both
contracts' closes, so that the change itself is no return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.moments import DAY_MS


def family_of(symbol: Column) -> Column:
    """The code without month letter and year digit."""
    return F.substring(symbol, F.lit(1), F.length(symbol) - 2)


def term_of(symbol: Column) -> Column:
    """Year digit and month letter: sorts a family's contracts by delivery."""
    return F.concat(F.substring(symbol, -1, 1), F.substring(symbol, -2, 1))


def symbol_of(family: Column, term: Column) -> Column:
    """The code of a family's contract."""
    return F.concat(family, F.substring(term, 2, 1), F.substring(term, 1, 1))


def family_quotes(bars: DataFrame) -> DataFrame:
    """``family, t, quotes``: what all contracts of a family quote at one moment, by term.

    ``bars`` has ``symbol, t, delivery, close, volume``; the highest delivery of a candle counts.  A family has at most
    one contract for each letter and digit, which bounds the map.  Both groupings use one shuffle, by family and moment.
    """
    last = F.max(F.struct("delivery", "close", "volume")).alias("last")
    candles = bars.select(family_of(F.col("symbol")).alias("family"), term_of(F.col("symbol")).alias("term"), "t", "delivery", "close", "volume")
    candles = candles.repartition("family", "t").groupBy("family", "t", "term").agg(last)
    quote = F.struct("term", F.struct("last.close", "last.volume"))
    return candles.groupBy("family", "t").agg(F.map_from_entries(F.collect_list(quote)).alias("quotes"))


def front_terms(quotes: DataFrame) -> DataFrame:
    """``family, day, front``: the latest contract that led its family in volume on that day or before.

    Volumes are summed per contract and day first, so only one row per family and day is put in order.
    """
    day = F.floor(F.col("t") / DAY_MS).alias("day")
    traded = quotes.select("family", day, F.explode("quotes").alias("term", "quote")).groupBy("family", "day", "term")
    traded = traded.agg(F.sum(F.coalesce("quote.volume", F.lit(0))).alias("volume"))
    # Of equal volumes the earlier contract leads.
    leaders = traded.groupBy("family", "day").agg(F.min(F.struct(-F.col("volume"), "term")).alias("first"))
    so_far = Window.partitionBy("family").orderBy("day")
    return leaders.select("family", "day", F.max("first.term").over(so_far).alias("front"))


def roll_factors(quotes: DataFrame, series: DataFrame) -> DataFrame:
    """``family, term, factor`` for every contract in ``series``: the product of the ratios of all later changes.

    A ratio is taken at the latest moment before the new contract's first row at which both contracts have a close; it is
    1 where there is none.
    """
    by_term = Window.partitionBy("family").orderBy("term")
    rolls = series.groupBy("family", "term").agg(F.min("t").alias("start")).withColumn("old", F.lag("term").over(by_term))
    close = lambda term: F.try_element_at("quotes", F.col(term))["close"]
    both = (
        quotes.join(rolls.where("old is not null"), "family")
        .where(F.col("t") < F.col("start"))
        .select("family", "term", "t", (close("term") / close("old")).alias("ratio"))
        .where("ratio is not null")
    )
    ratios = both.groupBy("family", "term").agg(F.max_by("ratio", "t").alias("ratio"))
    later = Window.partitionBy("family").orderBy(F.desc("term")).rowsBetween(Window.unboundedPreceding, -1)
    ratio = F.coalesce("ratio", F.lit(1.0))
    factor = F.coalesce(F.product(ratio).over(later), F.lit(1.0))
    return rolls.join(ratios, ["family", "term"], "left").select("family", "term", factor.alias("factor"))


def continuous_series(quotes: DataFrame) -> DataFrame:
    """``family, t, symbol, close, adj_close`` at every moment at which the family's front contract has a candle."""
    daily = quotes.withColumn("day", F.floor(F.col("t") / DAY_MS)).join(front_terms(quotes), ["family", "day"])
    close = F.try_element_at("quotes", F.col("front"))["close"]
    series = daily.select("family", "t", F.col("front").alias("term"), close.alias("close")).where("close is not null")
    return series.join(roll_factors(quotes, series), ["family", "term"]).select(
        "family",
        "t",
        symbol_of(F.col("family"), F.col("term")).alias("symbol"),
        "close",
        (F.col("close") * F.col("factor")).alias("adj_close"),
    )
