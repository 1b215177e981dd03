"""Near-duplicate detection: SimHash fingerprints linked through vantage-point trees.

Two fingerprints that differ in at most three bits differ in at most one bit of
one of their 32-bit halves, so each half has a tree searched with radius one.
Every level of a tree has a vantage point over bits of its own and branches by
the Hamming distance to it.  By the triangle inequality a fingerprint within
the radius has the same distance, or on one level a distance of one more or
less: all other branches are pruned.  Each fingerprint lives in one leaf and
visits those neighbouring leaves that may hold a match; leaves are spread over
the cluster, and every resident is compared exactly with what shares its leaf.
More fingerprints make the levels narrower and more, so leaves stay small.

Only distinct fingerprints enter the trees, so groups of copies cost one entry
each, and a leaf returns links that span its matches, not all pairs.

A null or empty text has fingerprint zero and is linked like any other.  Rows
with a null ``doc_id`` take part but cannot name a component; repeated rows
each get their row.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import read_documents, stored, text_or_empty, unused
from tickloom.llm.workers import send_package
from tickloom.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
HALF = 32
#: Levels are chosen so that a leaf is expected to have at most so many residents.
LEAF = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text's word shingles: a bit is set if it is in over half of their XXH64."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle_words, len(words))
    places = list(zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(places), 50_000):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places[i : i + 50_000]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(places), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (64 bits as a long) for every row of ``docs``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints, pa.int64())],
                ["doc_id", "text_hash", "fingerprint"],
            )

    send_package(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )
    return texts.mapInArrow(batches, "doc_id long, text_hash long, fingerprint long")


def level_bits(count: int) -> int:
    """Bits per tree level: the widest for which ``count`` random fingerprints leave at most ``LEAF`` in a leaf."""
    for width in (8, 4, 2):
        if count * (comb(2 * width, width) / 4**width) ** (HALF // width) <= LEAF:
            return width
    return 1


def leaves(vantage: int, width: int) -> Column:
    """For a column ``fingerprint`` the leaves it belongs to: ``leaf`` and whether it only visits."""
    places = []
    for half in (0, 1):
        distance = [
            F.bit_count(
                F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.lit(vantage)), half * HALF + at).bitwiseAND(
                    F.lit(2**width - 1)
                )
            ).cast("long")
            for at in range(0, HALF, width)
        ]
        base = width + 1
        # Up to 2 ** 32 leaves of single-bit levels fit below the bit that tells the trees apart.
        step = [base**level for level in range(len(distance))]
        home = sum((d * F.lit(s) for d, s in zip(distance, step, strict=True)), F.lit(half * 2**60))
        places.append(F.struct(home.alias("leaf"), F.lit(False).alias("visits")))
        places += [
            F.when(d < width, F.struct((home + F.lit(s)).alias("leaf"), F.lit(True).alias("visits")))
            for d, s in zip(distance, step, strict=True)
        ]
    return F.filter(F.array(*places), lambda place: place.isNotNull())


def links_in_leaves(leaf: np.ndarray, visits: np.ndarray, prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that span the matches in each leaf. Rows are grouped by leaf, residents before visitors."""
    first = np.flatnonzero(np.concatenate(([True], leaf[1:] != leaf[:-1])))
    group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(leaf))))
    residents = np.bincount(group, weights=~visits, minlength=len(first)).astype(np.int64)[group]
    start = first[group]
    label = np.arange(len(leaf))
    rows, links, nth = np.arange(len(leaf)), [], 0
    while True:
        rows = rows[(rows - start[rows] > nth) & (residents[rows] > nth)]
        if not len(rows):
            return links
        other = start[rows] + nth
        near = np.bitwise_count(prints[rows] ^ prints[other]) <= max_bits
        # Equal labels mean linked already.
        near &= label[rows] != label[other]
        if near.any():
            links.append(np.stack([prints[rows[near]], prints[other[near]]]))
            label[rows[near]] = label[other[near]]
        nth += 1


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst``: links between distinct fingerprints that connect all pairs at most ``max_bits`` (up to 3) apart."""
    if max_bits > 3:
        raise ValueError("the trees find fingerprints that differ in at most 3 bits")
    size = prints.agg(F.count("*").alias("n"), F.max("fingerprint").alias("vantage")).first()
    placed = prints.select(
        "fingerprint", F.inline(leaves(size["vantage"] or 0, level_bits(size["n"])))
    )

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in rows:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)]
            new.append(batch.column(2).to_numpy().view(np.uint64))
            held = new if held is None else [np.concatenate(pair) for pair in zip(held, new, strict=True)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole:
                yield from found([column[:whole] for column in held])
                held = [column[whole:] for column in held]
        if held is not None and len(held[0]):
            yield from found(held)

    def found(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for src, dst in links_in_leaves(*columns, max_bits):
            yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

    return (
        placed.select("leaf", "visits", "fingerprint")
        .repartition("leaf")
        .sortWithinPartitions("leaf", "visits")
        .mapInArrow(batches, "src long, dst long")
    )


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id, text_hash`` for every row; a component is named by its smallest ``doc_id``."""
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    labels = connected_components(stored(link_fingerprints(distinct, max_bits), "fingerprint-links"))
    members = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    names = members.groupBy("label").agg(F.min("first").alias("component_id"))
    return rows.join(members.join(names, "label").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "text_hash"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without documents whose group of near copies has a smaller ``doc_id``, all columns kept.

    Rows that share a ``doc_id`` but not a text are judged apart; rows without a ``doc_id`` stay.
    """
    key = unused(docs, "_text_hash")
    others = near_copies(docs).where("doc_id != component_id").select("doc_id", F.col("text_hash").alias(key)).distinct()
    hashed = docs.withColumn(key, F.xxhash64(text_or_empty()))
    return hashed.join(others, ["doc_id", key], "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_copies(read_documents(spark, base)).select("doc_id", digits.alias("fingerprint"), "component_id")
