"""Column expressions for exchange moments.

A moment is 17-digit text ``yyyyMMddHHmmssSSS`` in exchange local time with no
zone.  Everything here works on plain ``long`` milliseconds computed with
integer arithmetic, so results never depend on the session time zone and every
expression stays inside whole-stage code generation.

Naming: ``*_ms`` columns are milliseconds since 1970-01-01 00:00 read
zone-free; ``ms_of_day`` is milliseconds since the moment's own midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
MOMENT_REGEX = r"^[0-9]{17}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(m: Column, pos: int, length: int) -> Column:
    return F.substring(m, pos, length).try_cast("int")


def moment_ms_of_day(moment: Column | str) -> Column:
    """Milliseconds since midnight, or null when the time part is impossible."""
    m = _col(moment)
    hh, mi, ss, sss = _part(m, 9, 2), _part(m, 11, 2), _part(m, 13, 2), _part(m, 15, 3)
    ok = m.rlike(MOMENT_REGEX) & (hh < 24) & (mi < 60) & (ss < 60)
    return F.when(ok, (hh * 3_600_000 + mi * 60_000 + ss * 1_000 + sss).cast("long"))


def moment_epoch_day(moment: Column | str) -> Column:
    """Days since 1970-01-01 of a 17-digit moment; null for an impossible date."""
    m = _col(moment)
    day = F.try_to_date(F.substring(m, 1, 8), "yyyyMMdd")
    # Year 0000 is not a calendar year, although the date parser accepts it.
    return F.when(m.rlike(MOMENT_REGEX) & ~m.startswith("0000"), F.unix_date(day))


def moment_ms(moment: Column | str) -> Column:
    """Zone-free epoch milliseconds of a moment, null unless it is a valid calendar moment."""
    return moment_epoch_day(moment).cast("long") * DAY_MS + moment_ms_of_day(moment)


def is_valid_moment(moment: Column | str) -> Column:
    """True for 17 digits forming a real date and time of day (null-safe: false on null)."""
    return F.coalesce(moment_ms(moment).isNotNull(), F.lit(False))


def floor_to(ms: Column | str, width_ms: int | Column) -> Column:
    """Start of the tumbling bucket of ``width_ms`` that holds ``ms`` (grid from 0)."""
    c = _col(ms)
    return c - F.pmod(c, F.lit(width_ms) if isinstance(width_ms, int) else width_ms)


def floor_from_midnight(ms: Column | str, width_ms: int | Column) -> Column:
    """Bucket start on a grid restarting at every midnight.

    The last bucket of a day is shorter when the width does not divide a day, and
    no bucket spans midnight.  Equal to :func:`floor_to` when it does divide.
    """
    c = _col(ms)
    w = F.lit(width_ms) if isinstance(width_ms, int) else width_ms
    return c - F.pmod(F.pmod(c, F.lit(DAY_MS)), w)


def ms_of_day(ms: Column | str) -> Column:
    """Milliseconds since midnight of zone-free epoch milliseconds."""
    return F.pmod(_col(ms), F.lit(DAY_MS))


def _div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def format_day(ms: Column | str) -> Column:
    """``yyyyMMdd`` text of the day holding ``ms``."""
    return F.date_format(F.date_from_unix_date(_div(_col(ms), DAY_MS).cast("int")), "yyyyMMdd")


def format_time_of_day(t: Column | str) -> Column:
    """``HHmmssSSS`` text of milliseconds since midnight."""
    c = _col(t)
    return F.concat(
        F.lpad(_div(c, 3_600_000).cast("string"), 2, "0"),
        F.lpad(F.pmod(_div(c, 60_000), F.lit(60)).cast("string"), 2, "0"),
        F.lpad(F.pmod(_div(c, 1_000), F.lit(60)).cast("string"), 2, "0"),
        F.lpad(F.pmod(c, F.lit(1_000)).cast("string"), 3, "0"),
    )


def format_moment(ms: Column | str) -> Column:
    """17-digit ``yyyyMMddHHmmssSSS`` text of zone-free epoch milliseconds."""
    c = _col(ms)
    return F.concat(format_day(c), format_time_of_day(ms_of_day(c)))


def hhmm_to_ms(hhmm: str | int | None) -> int | None:
    """``'1000'`` → 36,000,000.  ``None`` and ``'9999'`` mean unbounded."""
    if hhmm is None or str(hhmm) == "9999":
        return None
    s = f"{int(hhmm):04d}"
    h, m = int(s[:2]), int(s[2:])
    if h > 24 or m > 59 or (h == 24 and m):
        raise ValueError(f"not a HHmm time of day: {hhmm!r}")
    return (h * 60 + m) * 60_000


def day_start_text(yyyymmdd: str | int | None) -> str | None:
    """Validate a ``yyyyMMdd`` bound and return it as text (``None`` is unbounded)."""
    if yyyymmdd is None:
        return None
    s = str(yyyymmdd)
    if len(s) != 8 or not s.isdigit():
        raise ValueError(f"not a yyyyMMdd day: {yyyymmdd!r}")
    return s
