"""Jobs over text lines (the ``corpus_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.text import word_count_of
from tickloom.operators.words import explode_words, heavy_hitters, length_histogram, top_ties, word_counts as count_words
from tickloom.session import run_folder
from tickloom.sources.tables import read_corpus_lines
from tickloom.sources.writers import write_report


def _words(spark: SparkSession, base: str, keep: list[str] | None = None) -> DataFrame:
    return explode_words(read_corpus_lines(spark, base), keep=keep)


def top_words_of(lines: DataFrame) -> DataFrame:
    """``word, n`` for the word or words with the highest count over ``line``, ties kept, by word."""
    return top_ties(count_words(explode_words(lines))).orderBy("word")


def length_histogram_of(lines: DataFrame, utf16: bool = False) -> DataFrame:
    """``word_len, n`` over the words of ``line``."""
    return length_histogram(explode_words(lines), utf16=utf16)


def tab_report_line(key: str):
    """``key<TAB>n`` report lines."""
    return F.concat(F.col(key).cast("string"), F.lit("\t"), F.col("n").cast("string"))


def _tab_report(spark: SparkSession, df: DataFrame, key: str, job: str, output: str | None) -> DataFrame:
    out = output or run_folder(spark, job)
    return write_report(df, out, tab_report_line(key), [key], single_file=True)


def most_frequent_words(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Whole job: the word or words with the highest count, ties kept, written as ``word<TAB>n``."""
    top = top_words_of(read_corpus_lines(spark, base))
    return _tab_report(spark, top, "word", "most_frequent_words", output)


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct word with its occurrences and the number of files it occurs in."""
    return count_words(_words(spark, base, keep=["file_name"]), with_files="file_name")


def word_length_histogram(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Whole job: word occurrences per length in code points, written as ``word_len<TAB>n``."""
    h = length_histogram_of(read_corpus_lines(spark, base))
    return _tab_report(spark, h, "word_len", "word_length_histogram", output)


def word_length_histogram_utf16(spark: SparkSession, base: str) -> DataFrame:
    """Word occurrences per length in UTF-16 code units, as a Java program measures strings."""
    return length_histogram(_words(spark, base), utf16=True)


def top_words_per_file(spark: SparkSession, base: str) -> DataFrame:
    """For each file, its most frequent word or words (ties kept)."""
    per_file = _words(spark, base, keep=["file_name"]).groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_ties(per_file, ["file_name"]).select("file_name", "word", "n")


def characteristic_words_per_file(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For each file the ``k`` words that set it apart: frequent in it, found in few other files.

    The score is a word's count in the file times the logarithm of how many times more files there are than files
    with the word.  Ties go by word.
    """
    counts = _words(spark, base, keep=["file_name"]).groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = counts.agg(F.count_distinct("file_name")).scalar()
    scored = counts.join(files, "word").withColumn("score", F.col("n") * F.log(total / F.col("files"))).where(F.col("files") < total)
    # Ranked by number before a filter on it, so that only each task's best words are shuffled.
    best = Window.partitionBy("file_name").orderBy(F.round("score", 9).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("file_name", "rank", "word", "n", "files", "score")


def text_file_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lines, blank lines, words, longest line in words, CR-terminated lines, last line number."""
    lines = read_corpus_lines(spark, base).select("file_name", "line_no", word_count_of("line").alias("_w"), "line")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_w") == 0, 1)).alias("blank_lines"),
        F.sum("_w").cast("long").alias("words"),
        F.max("_w").cast("long").alias("max_words"),
        F.count(F.when(F.col("line").endswith("\r"), 1)).alias("crlf_lines"),
        F.max("line_no").alias("max_line_no"),
    )


def approx_top_words(spark: SparkSession, base: str, support: float = 0.001) -> DataFrame:
    """Heavy-hitter words (at least 0.1% of all occurrences) found in bounded memory per task."""
    hh = heavy_hitters(_words(spark, base), support)
    return hh.select("word", F.col("n").cast("double").alias("n_est"))


def approx_distinct_words(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct words per file from a mergeable HyperLogLog sketch (about 0.8% error)."""
    w = _words(spark, base, keep=["file_name"])
    g = w.groupBy("file_name").agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("_est"))
    return g.select("file_name", F.col("_est").cast("double").alias("distinct_est"))
