"""Secret scanning over a ledger of text versions.

Every text is addressed by its content digest.  The ledger, a Parquet table,
has one row per digest and rule version scanned so far, with the findings.  A
scan reads only texts that the ledger lacks for the current rules, once each
however many paths hold them, appends what it found, and joins the findings
back to all paths.  Changed rules get a new version and are applied to every
text again.

A null text counts as empty.  Repeated rows get equal findings each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import SPANS, count_kind, pattern_spans, read_documents, span_text, text_or_empty
from tickloom.session import run_folder

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: Name of these rules in the ledger; a change to any pattern needs a new one.
RULES = "credentials-1"
LEDGER = f"digest string, rules string, spans {SPANS}"


def secret_spans(text: Column) -> Column:
    """Credentials in a text by position: assigned values of 6 characters or more, access key ids, long hex strings."""
    found = F.concat(
        pattern_spans(text, "assign", ASSIGN, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 1)) >= 6),
        pattern_spans(text, "access", ACCESS),
        pattern_spans(text, "hex", HEX),
    )
    return F.sort_array(found)


def scan_new_texts(docs: DataFrame, ledger: str, rules: str = RULES) -> None:
    """Append to the ledger the findings in every text of ``docs`` that it lacks under ``rules``."""
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    scanned = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == rules)
    texts = docs.select(text_or_empty().alias("text")).withColumn("digest", F.sha2("text", 256))
    (
        texts.groupBy("digest")
        .agg(F.first("text").alias("text"))
        .join(scanned, "digest", "left_anti")
        .select("digest", F.lit(rules).alias("rules"), secret_spans(F.col("text")).alias("spans"))
        .write.mode("append")
        .parquet(ledger)
    )


def findings(docs: DataFrame, ledger: str, rules: str = RULES) -> DataFrame:
    """``doc_id, digest, spans`` for every row of ``docs``, scanning first what the ledger lacks."""
    scan_new_texts(docs, ledger, rules)
    scanned = docs.sparkSession.read.schema(LEDGER).parquet(ledger)
    hits = scanned.where((F.col("rules") == rules) & (F.size("spans") > 0)).select("digest", "spans")
    return (
        docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("digest"))
        .join(hits, "digest", "left")
        .select("doc_id", "digest", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
    )


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its number of secrets by kind and their places, from a ledger that starts empty."""
    found = findings(read_documents(spark, base), run_folder(spark, "secret-ledger"))
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(span_text(spans), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )
