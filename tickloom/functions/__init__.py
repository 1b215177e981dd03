"""Column-level building blocks: moments, numbers and words."""

from tickloom.functions.moments import (
    DAY_MS,
    floor_from_midnight,
    floor_to,
    format_day,
    format_moment,
    format_time_of_day,
    hhmm_to_ms,
    is_valid_moment,
    moment_ms,
    moment_ms_of_day,
    ms_of_day,
)
from tickloom.functions.numbers import clamp, is_finite, parse_finite_double, parse_int, parse_long
from tickloom.functions.text import (
    WORD_REGEX,
    code_point_length,
    strip_trailing_cr,
    utf16_length,
    word_count_of,
    words_of,
)

__all__ = [
    "DAY_MS",
    "WORD_REGEX",
    "clamp",
    "code_point_length",
    "floor_from_midnight",
    "floor_to",
    "format_day",
    "format_moment",
    "format_time_of_day",
    "hhmm_to_ms",
    "is_finite",
    "is_valid_moment",
    "moment_ms",
    "moment_ms_of_day",
    "ms_of_day",
    "parse_finite_double",
    "parse_int",
    "parse_long",
    "strip_trailing_cr",
    "utf16_length",
    "word_count_of",
    "words_of",
]
