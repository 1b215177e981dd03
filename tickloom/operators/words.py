"""Word statistics over text lines.

Words are maximal runs of characters other than space, tab, LF, CR and form
feed, with case, punctuation and Unicode form kept.  Counting is a hash
aggregation with map-side partial counts, so a very frequent word costs one
row per map task on the wire, never a hot reducer.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.text import code_point_length, utf16_length, words_of


def explode_words(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: ``keep..., word``."""
    keep = list(keep or [])
    return lines.select(*keep, F.explode(words_of(line)).alias("word"))


def word_counts(words: DataFrame, with_files: str | None = None) -> DataFrame:
    """``word, n`` (and ``files`` = distinct values of ``with_files``)."""
    if with_files is None:
        return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    per_file = words.groupBy("word", with_files).agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("word").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("files"))


def top_ties(counts: DataFrame, group: list[str] | None = None, n: str = "n") -> DataFrame:
    """Rows whose count equals the largest count (of their group), all ties kept.

    Without a group the largest count is found first and the rows are filtered
    by it where they are, so ties stay spread over the tasks.  With one,
    ``rank() == 1`` lets Spark keep only each task's local leaders before the
    shuffle (a partial group limit).
    """
    if not group:
        return counts.join(F.broadcast(counts.agg(F.max(n).alias(n))), n, "left_semi").select(*counts.columns)
    w = Window.partitionBy(*group).orderBy(F.col(n).desc())
    return counts.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def length_histogram(words: DataFrame, utf16: bool = False) -> DataFrame:
    """``word_len, n``: word occurrences per length in code points or UTF-16 units."""
    length = utf16_length("word") if utf16 else code_point_length("word")
    return words.groupBy(length.cast("int").alias("word_len")).agg(F.count(F.lit(1)).alias("n"))


def heavy_hitters(words: DataFrame, support: float, tracked: int = 16_384) -> DataFrame:
    """Words making up at least about ``support`` of all occurrences, with estimated counts: ``word, n``.

    One pass with a mergeable frequent-items sketch of ``tracked`` counters per task.  Estimates are off
    by a small multiple of ``N / tracked``, so words are kept from three quarters of the support on: none
    that reaches it is missed.
    """
    if not 0 < support < 1:
        raise ValueError("support must be in (0, 1)")
    most = int(2 / support)
    tops = words.agg(F.expr(f"approx_top_k(word, {most}, {max(tracked, most)})").alias("tops"), F.count("*").alias("total"))
    return (
        tops.select(F.explode("tops").alias("top"), "total")
        .where(F.col("top.count") >= 0.75 * support * F.col("total"))
        .select(F.col("top.item").alias("word"), F.col("top.count").alias("n"))
    )
