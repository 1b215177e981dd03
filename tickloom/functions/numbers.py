"""Null-safe numeric predicates and parsers used when typing trade fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer, the accepted form of a deal number.
INTEGER_REGEX = r"^[+-]?[0-9]+\z"
# A decimal number, blanks around it allowed; no type suffixes or hexadecimal digits.
DECIMAL_REGEX = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _col(x)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def parse_long(text: Column | str) -> Column:
    """Signed 64-bit integer from text, null when the text is not one (or overflows)."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_REGEX), c.try_cast("long"))


def parse_int(text: Column | str) -> Column:
    """Signed 32-bit integer from text, null when absent, malformed or out of range."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_REGEX), c.try_cast("int"))


def parse_finite_double(text: Column | str) -> Column:
    """A finite double from decimal text, null for anything else (``NaN``, ``oops``, ``10.5d``, empty)."""
    c = _col(text)
    v = F.when(c.rlike(DECIMAL_REGEX), c.try_cast("double"))
    return F.when(is_finite(v), v)


def clamp(x: Column, lo: float = -1.0, hi: float = 1.0) -> Column:
    """``x`` limited to ``[lo, hi]`` (floating-point noise can push a coefficient past 1)."""
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
