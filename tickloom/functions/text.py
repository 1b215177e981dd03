"""Column expressions for words and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed.  Every other character,
# including no-break and ideographic spaces, stays inside a word.
WORD_REGEX = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words_of(line: Column | str) -> Column:
    """Array of the words of a line, in order; empty for a blank line."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_REGEX), 0)


def word_count_of(line: Column | str) -> Column:
    """Number of words in a line."""
    return F.size(words_of(line))


def strip_trailing_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def utf16_length(word: Column | str) -> Column:
    """Length in UTF-16 code units: one per character up to U+FFFF, two beyond it."""
    return (F.octet_length(F.encode(_col(word), "UTF-16BE")) / 2).cast("int")


def code_point_length(word: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(word))
