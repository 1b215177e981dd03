"""Quality rules whose thresholds follow the corpus.

Fixed rules reject very short and very repetitive texts.  The others compare a
document with its own language and source: mergeable quantile sketches of each
measure are built per (language, source) and merged into one per language.  A
group's limit lies between the two, the nearer to its own the more documents it
has, and a document beyond it is rejected.  A joined filter applies the thresholds.

Words are separated by ASCII white space.  A null or empty text has no words
and is rejected; null languages and sources form groups of their own.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import NOT_SPACE, read_documents, stored, text_or_empty, words_of

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Further counts that only the measures use.
PARTS = ("n_lines", "n_same_as_before")

#: Measures with adaptive upper limits: a count, what it is divided by, a high quantile of the group, and how many
#: times the distance from the median to that quantile the limit lies above the median.  Good texts repeat lines and
#: phrases seldom but then in earnest, so only the outermost quantile shows how far they go.
MEASURES = {
    "chars_per_word": ("word_chars", "n_words", 0.9, 8.0),
    "symbols_per_word": ("n_symbols", "n_words", 0.9, 8.0),
    "same_as_before_share": ("n_same_as_before", "n_words", 0.9, 8.0),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.99, 3.0),
    "repeated_share": ("n_repeat_words", "n_words", 0.99, 3.0),
}
#: So few symbols, lines or words are no pattern, whatever their share.
FEW = 5
#: A group of so many documents has a limit halfway between its own and its language's.
HALFWAY = 5000
#: Size of the quantile sketches, which rank values to about 0.2 %; they are exact for groups of up to so many documents.
SKETCH_SIZE = 1600


def count_words_and_repeats(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``row`` (a struct of ``columns``) and the counts in ``COUNTS`` and ``PARTS`` for every row of ``docs``.

    ``n_symbols`` counts ``# * $ % & | < >``, ``n_dup_lines`` lines with a word that equal an
    earlier one, ``n_repeat_words`` words inside 8-word windows found twice or more in the text,
    ``n_same_as_before`` words that equal the word before.
    """
    line_has_word = lambda line: F.regexp_like(line, F.lit(NOT_SPACE))
    # Hashes of 2, then 4, then 8 words in a row.
    with_later = lambda column, k: F.transform(column, lambda h, i: F.xxhash64(h, F.get(column, i + k)))
    same_as_next_to = lambda w, i: (w["hash"] == F.get("placed", i - 1)["hash"]) | (
        w["hash"] == F.get("placed", i + 1)["hash"]
    )
    cover = lambda acc, at: F.struct(
        at.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).cast("long").alias("n")
    )
    n_windows = F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))
    return (
        docs.select(F.struct(*columns).alias("row"), text_or_empty().alias("text"))
        .select(
            "row",
            words_of(F.col("text")).alias("words"),
            F.filter(F.split("text", "\n"), line_has_word).alias("lines"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        )
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").cast("long").alias("n_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        )
        .withColumn("n_same_as_before", F.size(F.filter("hashes", lambda h, i: h == F.get("hashes", i - 1))).cast("long"))
        .withColumn("hashes", with_later("hashes", 1))
        .withColumn("hashes", with_later("hashes", 2))
        .withColumn("hashes", with_later("hashes", 4))
        .withColumn("windows", F.slice("hashes", F.lit(1), n_windows))
        # Only texts in which a window repeats are sorted.
        .withColumn("repeats", F.size(F.array_distinct("windows")) < F.size("windows"))
        .withColumn(
            "placed",
            F.when(
                F.col("repeats"),
                F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
            ),
        )
        .withColumn("covered", F.sort_array(F.transform(F.filter("placed", same_as_next_to), lambda w: w["at"])))
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(
                    "covered",
                    F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
                    cover,
                    lambda acc: acc["n"],
                ),
                F.lit(0).cast("long"),
            ),
        )
        .select("row", *COUNTS, *PARTS)
    )


def adaptive_limits(counted: DataFrame, halfway: int = HALFWAY) -> DataFrame:
    """``lang, source`` and the upper limit of every measure, from quantile sketches over rows that pass the fixed rules.

    ``counted`` has ``lang``, ``source`` and the measures. The result has one row per group.
    """
    sketches = (
        counted.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES))
    )
    by_lang = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m, SKETCH_SIZE).alias(f"lang_{m}") for m in MEASURES))

    own = F.col("n") / (F.col("n") + halfway)

    def limit(m: str):
        _, _, high, spreads = MEASURES[m]

        def of(sketch: str):
            middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, high))
            return middle + spreads * (upper - middle)

        # A group without any value of a measure has no limit of its own.  Equal limits must stay exactly as they are.
        common = of(f"lang_{m}")
        return (common + F.coalesce(own * (of(m) - common), F.lit(0.0))).alias(f"max_{m}")

    joined = sketches.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    return joined.select("s.lang", "s.source", *(limit(m) for m in MEASURES))


def judged(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``row`` (a struct of ``columns``), the counts, ``base_failed`` and ``kept`` for every row of ``docs``."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    counted = stored(
        count_words_and_repeats(docs, columns)
        .withColumns({"lang": F.col("row.lang"), "source": F.col("row.source"), "base_failed": base_failed})
        .withColumns({m: F.when(F.col(of) > 0, F.col(n) / F.col(of)) for m, (n, of, _, _) in MEASURES.items()}),
        "text-measures",
    )
    limits = stored(adaptive_limits(counted), "quality-limits")
    same_group = F.col("d.lang").eqNullSafe(F.col("l.lang")) & F.col("d.source").eqNullSafe(F.col("l.source"))
    within = [
        F.coalesce((F.col(m) <= F.col(f"max_{m}")) | (F.col(n) <= FEW), F.lit(True)) for m, (n, *_) in MEASURES.items()
    ]
    return (
        counted.alias("d")
        .join(limits.alias("l"), same_group, "left")
        .select("row", *COUNTS, "base_failed", reduce(and_, within, ~F.col("base_failed")).alias("kept"))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, all columns kept."""
    return judged(docs, docs.columns).where("kept").select("row.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its counts, whether a fixed rule rejects it, and whether it is kept."""
    columns = ["doc_id", "lang", "source"]
    return judged(read_documents(spark, base), columns).select("row.doc_id", *COUNTS, "base_failed", "kept")
