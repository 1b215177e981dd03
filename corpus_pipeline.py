"""From raw documents to packed training sequences.

``STAGES`` are applied in order; each takes ``(spark, docs, base)`` and its
result is written as Parquet and read back as the next stage's documents.  All
stages but the last return the columns of ``documents``.

1. ``quality``: documents that the quality rules reject go.
2. ``exact_dedup``: one document of every text stays.
3. ``near_dedup``: one document of every group of near copies stays.
4. ``personal_data``: personal data is replaced in the texts.
5. ``packing``: documents become pieces of token sequences of one length.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import exact_dedup, packing, pii, quality_rules, simhash_dedup
from tickloom.llm.common import read_documents, stored_alone
from tickloom.llm.token_ids import tokenizer_path


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the fixed and the adaptive quality rules."""
    return quality_rules.keep_good(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every text."""
    return exact_dedup.drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash_dedup.drop_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.sanitise(docs)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_duplicates),
    ("near_dedup", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents in ``base``, each stored before the next; only the last result is left."""
    *early, (_, last) = STAGES

    def pieces() -> DataFrame:
        docs = read_documents(spark, base)
        for name, stage in early:
            docs = stored_alone(spark, f"corpus-{name}", partial(stage, spark, docs, base))
        return last(spark, docs, base)

    return stored_alone(spark, "corpus", pieces)
