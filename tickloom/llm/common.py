"""Helpers shared by the corpus operators: stored intermediates, words, spans found by patterns."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import run_folder

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
#: Places in a text, in code points, the end exclusive.
SPANS = "array<struct<start:int,end:int,kind:string>>"


#: Folders written by :func:`stored` on the way to a result that :func:`stored_alone` is making.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The stored documents: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{base}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    Later uses read the files instead of computing ``df`` again, also after an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """What ``make`` returns, stored; tables that :func:`stored` wrote for it are removed, also if it fails.

    They can hold whole texts, with the personal data that the result lacks.
    """
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        try:
            result = make()
        finally:
            _on_the_way.reset(outer)
        return stored(result, name)
    finally:
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(column: str = "text") -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order; none for an empty or blank one."""
    return F.array_remove(F.split(text, SPACES), "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def in_blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each has items.

    Folding items into a growing array copies it at every step; with blocks the copies stay short.
    """

    def cut(items: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(items))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(items), size), lambda start: F.slice(items, start, size))

    return once(items, lambda items: F.when(F.size(items) > 0, cut(items)).otherwise(F.array(items)))


def pattern_spans(
    text: Column, kind: str, pattern: str, valid: Callable[[Column], Column] | None = None, sign: str = ""
) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, those that are ``valid``, as spans in code points.

    Splitting at the pattern gives the gaps between the same matches that
    extracting returns, so adding up lengths gives every position.  ``sign`` is
    a string that every match contains; texts without it are not searched.
    """
    steps = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")),
    )

    def add(acc: Column, step: Column) -> Column:
        start = acc["at"] + step["gap"]
        end = start + F.coalesce(F.length(step["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        good = step["hit"].isNotNull() & (valid(step["hit"]) if valid else F.lit(True))
        found = F.when(good, F.concat(acc["found"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(acc["found"]).cast(SPANS).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def placed(parts: Column) -> Column:
        """Spans of all blocks, moved by the lengths of the blocks before their own."""
        before = lambda i: F.aggregate(F.slice(parts, F.lit(1), i), F.lit(0), lambda total, part: total + part["at"])
        moved = lambda by: lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["kind"].alias("kind"))
        return F.flatten(F.transform(parts, lambda part, i: once(before(i), lambda by: F.transform(part["found"], moved(by)))))

    some = once(F.transform(in_blocks(steps), lambda block: F.aggregate(block, nothing, add)), placed)
    return F.when(F.contains(text, F.lit(sign)) & F.regexp_like(text, F.lit(pattern)), some).otherwise(F.array().cast(SPANS))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
