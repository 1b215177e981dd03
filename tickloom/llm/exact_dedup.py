"""Exact de-duplication that removes copies of frequent texts before any shuffle.

A Misra-Gries summary of the text digests names every digest that may make up
a given share of the rows.  Their groups are then counted exactly, and the
winners, a table whose size the share bounds, are broadcast: copies of a
frequent text are decided where they are read.  All other digests are counted by
an ordinary shuffle and joined back, so no task holds a whole group.

Of equal texts the row with the largest ``doc_id`` stays.  A null text equals
an empty one.  A null ``doc_id`` loses to any other; of rows that repeat both
text and ``doc_id`` one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.common import read_documents, stored, text_or_empty, unused

#: A digest is frequent from one in so many rows on; at most so many digests are.
FREQUENT_ONE_IN = 1000


def digest(column: str = "text") -> Column:
    """SHA-256 of the text in UTF-8, lowercase hex."""
    return F.sha2(text_or_empty(column), 256)


def frequent_digests(digests: DataFrame, one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """``digest`` of every text that makes up at least one in ``one_in`` rows, and perhaps a few others.

    The summary keeps mergeable counters per task. It has at most ``one_in`` rows.
    """
    tracked = 16 * one_in
    least = F.greatest(F.lit(2), F.floor(F.col("n") / one_in))
    return (
        digests.agg(F.expr(f"approx_top_k(digest, {one_in}, {tracked})").alias("tops"), F.count("*").alias("n"))
        .select(F.explode("tops").alias("top"), "n")
        .where(F.col("top.count") >= least)
        .select(F.col("top.item").alias("digest"))
    )


def copy_groups(docs: DataFrame, one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, digest``."""
    rows = stored(
        docs.select("doc_id", digest().alias("digest"), F.monotonically_increasing_id().alias("row")), "text-digests"
    )
    candidates = F.broadcast(frequent_digests(rows.select("digest"), one_in))
    rank = F.struct("doc_id", "row")
    groups = lambda some: some.groupBy("digest").agg(F.max(rank).alias("best"), F.count("*").alias("group_size"))
    winners = stored(groups(rows.join(candidates, "digest", "left_semi")), "frequent-texts")
    frequent = rows.join(F.broadcast(winners), "digest")
    rest = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    return frequent.unionByName(rest.join(groups(rest), "digest")).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "digest",
    )


def drop_copies(docs: DataFrame, one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """``docs`` with one row of every text, all columns kept."""
    key, best, order = unused(docs, "_digest"), unused(docs, "_best"), unused(docs, "_order")
    rows = docs.withColumn(key, digest())
    digests = stored(docs.select("doc_id", digest().alias("digest")), "text-digests")
    winners = (
        digests.join(F.broadcast(frequent_digests(digests.select("digest"), one_in)), "digest", "left_semi")
        .groupBy(F.col("digest").alias(key))
        .agg(F.max(F.struct("doc_id")).alias(best))
    )
    left = rows.join(F.broadcast(winners), key, "left").where(
        F.col(best).isNull() | F.col("doc_id").eqNullSafe(F.col(best)["doc_id"])
    )
    first = Window.partitionBy(key).orderBy(F.col("doc_id").desc_nulls_last())
    return left.withColumn(order, F.row_number().over(first)).where(F.col(order) == 1).select(*docs.columns)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays for its text and the size of its group."""
    return copy_groups(read_documents(spark, base)).withColumnRenamed("digest", "text_sha256")
