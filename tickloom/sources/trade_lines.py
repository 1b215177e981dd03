"""Typing raw trade export lines.

A good line is ``SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION``.
Export files carry ``#`` headers (sometimes after a byte-order mark), comment
lines, blank lines, short or long rows, bad numbers and malformed moments.
:func:`parse_trade_lines` types every line in one projection and names the
first rule it breaks, so loading, quarantining and auditing share one
definition of a usable deal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.moments import DAY_MS, moment_ms
from tickloom.functions.numbers import parse_finite_double, parse_int, parse_long

BOM = "\ufeff"

# Reasons a non-header line is rejected, in the order they are checked.
REJECT_REASONS = ("blank", "fields", "moment", "deal_id", "price")


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def is_header(line: Column | str) -> Column:
    """Header or comment: first character ``#`` after dropping one leading byte-order mark."""
    c = F.col(line) if isinstance(line, str) else line
    body = F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)
    return body.startswith("#")


def parse_trade_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed trade columns and a rejection reason to every raw line.

    Added columns: ``header`` (bool), ``n_fields``, ``symbol``, ``board``,
    ``moment``, ``deal_id``, ``price``, ``volume``, ``open_pos``,
    ``direction``, ``ts_ms`` (zone-free epoch ms), ``ms_of_day`` and
    ``reason`` (null for a header or a usable deal).  One trailing CR is
    ignored.  Fields after the eighth are ignored.
    """
    c = F.col(line_col)
    text = F.when(c.endswith("\r"), F.expr(f"substring(`{line_col}`, 1, length(`{line_col}`) - 1)")).otherwise(c)
    # The split is produced by a one-element explode: filters on the parsed
    # fields cannot be pushed below a generator, so the line is split once per
    # row instead of once per predicate that reads a field.
    df = lines.withColumn("_text", text).withColumn("_f", F.explode(F.array(F.split("_text", ",", -1))))
    f = F.col("_f")
    moment = _field(f, 2)
    direction = _field(f, 7)
    df = df.select(
        *lines.columns,
        is_header(F.col(line_col)).alias("header"),
        F.size(f).alias("n_fields"),
        _field(f, 0).alias("symbol"),
        _field(f, 1).alias("board"),
        moment.alias("moment"),
        parse_long(_field(f, 3)).alias("deal_id"),
        parse_finite_double(_field(f, 4)).alias("price"),
        parse_int(_field(f, 5)).alias("volume"),
        parse_int(_field(f, 6)).alias("open_pos"),
        F.when(direction != "", direction).alias("direction"),
        # Parsed once behind a generator as well, for the same reason as the split.
        F.explode(F.array(moment_ms(moment))).alias("ts_ms"),
        (F.col("_text") == "").alias("_blank"),
    ).withColumn("ms_of_day", F.pmod("ts_ms", F.lit(DAY_MS)))
    reason = (
        F.when(F.col("header"), F.lit(None).cast("string"))
        .when(F.col("_blank"), "blank")
        .when(F.col("n_fields") < 5, "fields")
        .when(F.col("ts_ms").isNull(), "moment")
        .when(F.col("deal_id").isNull(), "deal_id")
        .when(F.col("price").isNull(), "price")
    )
    return df.withColumn("reason", reason).drop("_blank")


def usable_deals(
    lines: DataFrame,
    line_col: str = "line",
    require_id: bool = True,
    exact_fields: int | None = None,
) -> DataFrame:
    """Typed deals from raw lines, dropping headers and malformed lines.

    ``require_id=False`` keeps lines whose deal number is bad (the daily range
    report never reads it).  ``exact_fields=8`` keeps only lines with exactly
    eight fields, as the lead-lag job demands.
    """
    p = parse_trade_lines(lines, line_col)
    ok = ~F.col("header") & (F.col("n_fields") >= 5) & F.col("ts_ms").isNotNull() & F.col("price").isNotNull()
    if require_id:
        ok = ok & F.col("deal_id").isNotNull()
    if exact_fields is not None:
        ok = ok & (F.col("n_fields") == exact_fields)
    return p.where(ok)
