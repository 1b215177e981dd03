"""Personal data: patterns, plus terms that give protected entities away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Other words may reveal such an entity as well.  How much a term tells is
estimated from the whole corpus, as pointwise mutual information divided by
the information content of what it tells of (0: nothing, 1: the term never
appears without it).  A term is disclosing beyond a threshold, in two ways:

* it gives away one entity, as a person's name does: the documents that have
  the term are mostly those that hold the entity.  It counts once the corpus
  has it ``MIN_OCCURRENCES`` times;
* it gives away that an entity follows, as "reach me at" does: it mostly stands
  next to entities, at least ``MIN_ENTITIES`` different ones.

In a document that holds the entity every occurrence of a disclosing term is
generalised to its kind, and removed if the term appears nowhere else.

A null or empty text has no spans.  Rows that repeat each get their own spans.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import (
    SPANS,
    count_kind,
    in_blocks,
    once,
    pattern_spans,
    read_documents,
    span_text,
    stored,
    stored_alone,
    text_or_empty,
    unused,
)

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: The fixed kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

#: How far from an entity, in code points, a term counts as next to it.
REACH = 30
#: Fewer occurrences of a term, or different entities next to it, may be chance.
MIN_OCCURRENCES = 3
MIN_ENTITIES = 5
#: A term needs to tell so much of an entity's information; beyond ``REMOVED`` it appears nowhere else.
DISCLOSING = 0.9
REMOVED = 0.999
TERM = r"\p{L}+"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _is_ip(hit: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return F.regexp_like(hit, F.lit(rf"^{part}\.{part}\.{part}\.{part}$"))


def _is_card(hit: Column) -> Column:
    """13 to 19 digits whose Luhn sum, doubling every second one from the right, ends in 0."""
    numbers = F.transform(F.split(F.reverse(_digits(hit)), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    total = F.aggregate(doubled, F.lit(0), lambda acc, d: acc + F.coalesce(d, F.lit(0)))
    return F.length(_digits(hit)).between(13, 19) & (total % 10 == 0)


def entity_spans(text: Column) -> Column:
    """Spans of the fixed kinds, kind by kind, each in order of place."""
    return F.concat(
        pattern_spans(text, "email", EMAIL, sign="@"),
        pattern_spans(text, "ip", IP, _is_ip),
        pattern_spans(text, "card", CARD, _is_card),
        pattern_spans(text, "phone", PHONE, lambda hit: F.length(_digits(hit)).between(9, 15), sign="+"),
    )


def _overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def _entity_ids(text: Column, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.xxhash64(F.substring(text, s["start"] + 1, s["end"] - s["start"])))


def _terms(text: Column) -> Column:
    """The letter runs of a text, lower-cased one by one as their places are looked up."""
    return F.transform(F.array_remove(F.split(text, r"[^\p{L}]+"), ""), F.lower)


def _terms_beside(text: Column, spans: Column) -> Column:
    """For every span the whole letter runs within reach on either side, outside other spans: ``entity, term``."""

    def beside(span: Column, entity: Column) -> Column:
        start = F.greatest(span["start"] - REACH, F.lit(0))
        before = F.substring(text, start + 1, span["start"] - start)
        after = F.substring(text, span["end"] + 1, F.lit(REACH))

        def placed(part: Column, at: Column, whole: Column) -> Column:
            return F.transform(
                F.filter(pattern_spans(part, "term", TERM), whole),
                lambda t: F.struct(
                    entity.alias("entity"),
                    F.lower(F.substring(part, t["start"] + 1, t["end"] - t["start"])).alias("term"),
                    (at + t["start"]).alias("start"),
                    (at + t["end"]).alias("end"),
                ),
            )

        return F.concat(
            placed(before, start, lambda t: (t["start"] > 0) | (start == 0)),
            placed(after, span["end"], lambda t: t["end"] < REACH),
        )

    near = F.flatten(F.zip_with(spans, _entity_ids(text, spans), beside))
    return F.transform(
        F.filter(near, lambda t: ~_overlaps(spans, t)), lambda t: F.struct(t["entity"].alias("entity"), t["term"].alias("term"))
    )


def _term_counts(docs: DataFrame, beside: DataFrame) -> DataFrame:
    """``term, occurrences, term_docs`` over all documents, ``near`` and ``entities`` from the places next to entities."""
    near = beside.groupBy("term", "entity").count().groupBy("term").agg(
        F.count("*").alias("entities"), F.sum("count").alias("near")
    )
    # Every occurrence, and every distinct term of a document once more to count documents.
    counted = lambda terms, once: F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(once).alias("once")))
    words = (
        docs.select(_terms(text_or_empty()).alias("terms"))
        .select(F.explode(F.concat(counted(F.col("terms"), 0), counted(F.array_distinct("terms"), 1))).alias("t"))
        .groupBy("t.term")
        .agg(F.sum(1 - F.col("t.once")).alias("occurrences"), F.sum("t.once").alias("term_docs"))
    )
    return stored(words.join(near, "term", "left"), "term-counts")


def _tells_of_any(counted: DataFrame) -> DataFrame:
    """``term, removed`` for terms that give away that an entity is next to them."""
    totals = counted.agg(F.sum("occurrences").alias("all"), F.sum("near").alias("near")).first()
    # Information content of an entity: how unlikely a word is to stand next to one.
    content = log(totals["all"] / totals["near"]) if totals["near"] and totals["near"] < totals["all"] else 1.0
    surely_near = F.least(F.col("near") / F.col("occurrences"), F.lit(1.0))
    disclosure = 1 + F.log(surely_near) / content
    return counted.where((F.col("entities") >= MIN_ENTITIES) & (disclosure >= DISCLOSING)).select(
        "term", (disclosure >= REMOVED).alias("removed")
    )


def _tells_of_one(found: DataFrame, terms: DataFrame, counted: DataFrame) -> DataFrame:
    """``number, term, removed`` for terms that give away an entity of their document.

    ``terms`` has the distinct ``number, term`` of documents with entities.
    """
    held = found.select("number", F.explode(F.array_distinct("ids")).alias("entity"))
    n_docs = found.count()
    # An entity in d of n documents has the information log(n / d), so a term tells a share s of it
    # if the entity is in at least (d / n) ** (1 - s) of the term's documents.
    least = lambda share: F.pow(F.col("entity_docs") / n_docs, F.lit(1 - share))
    entities = stored(
        held.groupBy("entity").agg(F.count("*").alias("entity_docs")).where(F.col("entity_docs") < n_docs), "entity-counts"
    )
    most = entities.agg(F.max(F.col("entity_docs") / least(DISCLOSING))).first()[0] or 0.0
    # Terms in too many documents to tell of any entity, or of one beside them, make no pairs.
    known = counted.where((F.col("occurrences") >= MIN_OCCURRENCES) & (F.col("term_docs") <= most))
    pairs = stored(
        terms.join(known.select("term", "term_docs"), "term")
        .join(held.join(entities, "entity"), "number")
        .where(F.col("term_docs") * least(DISCLOSING) <= F.col("entity_docs")),
        "term-entity-pairs",
    )
    share = F.col("both") / F.col("term_docs")
    telling = (
        pairs.groupBy("term", "entity", "term_docs", "entity_docs")
        .agg(F.count("*").alias("both"))
        .where(share >= least(DISCLOSING))
        .select("term", "entity", (share >= least(REMOVED)).alias("removed"))
    )
    return pairs.join(telling, ["term", "entity"]).select("number", "term", "removed")


def _places(text: Column, entities: Column, terms: Column, removed: Column) -> Column:
    """Spans of all occurrences of ``terms`` outside ``entities``."""
    term_at = lambda s: F.lower(F.substring(text, s["start"] + 1, s["end"] - s["start"]))
    kind = lambda s: F.when(F.array_contains(removed, term_at(s)), "removed").otherwise("term")
    spans = pattern_spans(text, "term", TERM, lambda hit: F.array_contains(terms, F.lower(hit)))
    return F.transform(
        F.filter(spans, lambda s: ~_overlaps(entities, s)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), kind(s).alias("kind")),
    )


def find_spans(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``row`` (a struct of ``columns``), ``entities`` and ``terms`` (spans) for every row of ``docs``."""
    some = lambda column: F.when(F.size("entities") > 0, column)
    found = stored(
        docs.select(F.struct(*columns).alias("row"), text_or_empty().alias("text"))
        .withColumn("entities", entity_spans(F.col("text")))
        .withColumn("ids", some(_entity_ids(F.col("text"), F.col("entities"))))
        .withColumn("beside", some(_terms_beside(F.col("text"), F.col("entities"))))
        .withColumn("text", some(F.col("text")))
        .withColumn("number", F.monotonically_increasing_id()),
        "personal-data",
    )
    counted = _term_counts(docs, found.select(F.explode("beside").alias("b")).select("b.*"))
    terms = found.where("text is not null").select("number", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    disclosing = (
        terms.join(_tells_of_any(counted), "term")
        .select("number", "term", "removed")
        .unionByName(_tells_of_one(found, terms, counted))
        .groupBy("number")
        .agg(F.collect_set("term").alias("terms"), F.collect_set(F.when(F.col("removed"), F.col("term"))).alias("removed"))
    )
    places = F.when(F.col("terms").isNotNull(), _places(*(F.col(c) for c in ("text", "entities", "terms", "removed"))))
    return found.join(disclosing, "number", "left").select(
        "row", "entities", F.coalesce(places, F.array().cast(SPANS)).alias("terms")
    )


def without_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets, removed terms by nothing."""

    def replaced_in(block: Column, first: Column) -> Column:
        """What the part of the text from ``first`` to the end of the block's spans becomes."""
        # Places are looked up in this part alone, as finding one takes time in proportion to the text before it.
        part = F.substring(text, first + 1, F.array_max(block["end"]) - first)

        def add(part: Column):
            def step(acc: Column, span: Column) -> Column:
                label = F.when(span["kind"] == "removed", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
                gap = F.substring(part, acc["at"] - first + 1, span["start"] - acc["at"])
                apart = span["start"] >= acc["at"]
                parts = F.when(apart, F.concat(acc["parts"], F.array(gap, label))).otherwise(acc["parts"])
                return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), parts.alias("parts"))

            return step

        start = F.struct(first.alias("at"), F.array().cast("array<string>").alias("parts"))
        return once(part, lambda part: F.aggregate(block, start, add(part), lambda acc: F.array_join(acc["parts"], "")))

    def replaced(blocks: Column) -> Column:
        ends = lambda blocks: F.transform(blocks, lambda block: F.array_max(block["end"]))
        last = lambda i: F.coalesce(F.array_max(ends(F.slice(blocks, F.lit(1), i))), F.lit(0))
        parts = F.transform(blocks, lambda block, i: once(last(i), lambda first: replaced_in(block, first)))
        return F.concat(F.array_join(parts, ""), F.substring(text, last(F.size(blocks)) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, once(in_blocks(F.sort_array(spans)), replaced)).otherwise(text)


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing terms generalised or removed in ``text``, other columns unchanged."""
    found = find_spans(docs, docs.columns).select("row.*", F.concat("entities", "terms").alias(unused(docs, "_spans")))
    spans = F.col(found.columns[-1])
    return found.withColumn("text", without_spans(F.col("text"), spans)).select(*docs.columns)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its entities by kind and the places of all spans; no copy of a text is left behind."""

    def listed() -> DataFrame:
        found = find_spans(read_documents(spark, base), ["doc_id"])
        entities = F.col("entities")
        return found.select(
            "row.doc_id",
            *(count_kind(entities, kind).alias(f"n_{kind}") for kind in KINDS),
            F.sha2(span_text(entities), 256).alias("base_sha256"),
            span_text(F.concat("entities", "terms")).alias("spans"),
        )

    return stored_alone(spark, "personal-data-places", listed)
