"""Parsers for raw text lines, as column expressions that never fail a job.

Bad lines become a reason string instead of an exception, so a job can keep the
good rows and quarantine the rest in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters trimmed from both ends of a line or field: space, tab, carriage return.
_TRIM = r"^[ \t\r]+|[ \t\r]+\z"
#: An optional sign and ASCII digits.
_INTEGER = r"^[+-]?[0-9]+\z"
#: A decimal number: optional sign, digits with at most one point (at least one digit), optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
#: Words for non-finite values, in any letter case, with an optional sign.
_NONFINITE = r"(?i)^[+-]?(nan|inf|infinity)\z"


def trim_blanks(c: Column) -> Column:
    """Removes spaces, tabs and carriage returns around a string."""
    return F.regexp_replace(c, _TRIM, "")


def item_of(line: Column) -> Column:
    """The 64-bit integer item of a line, or null when the line is not an item."""
    t = trim_blanks(line)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def item_reason(line: Column) -> Column:
    """Why a line is not an item: null, blank, out_of_range or not_an_integer; null for items."""
    t = trim_blanks(line)
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(t == "", F.lit("blank"))
        .when(t.rlike(_INTEGER) & t.try_cast("bigint").isNull(), F.lit("out_of_range"))
        .when(~t.rlike(_INTEGER), F.lit("not_an_integer"))
    )


def _field(parts: Column, n: int) -> Column:
    return trim_blanks(F.get(parts, n))


def point_fields(line: Column) -> Column:
    """Parses an ``x,y[,...]`` line into a struct ``x, y, reason``.

    Accepted lines have ``reason`` null and finite ``x, y``; otherwise ``reason``
    is the first that applies of blank, one_field, not_finite and not_a_number.
    """
    t = trim_blanks(line)
    parts = F.split(t, ",", -1)
    f1, f2 = _field(parts, 0), _field(parts, 1)
    x, y = f1.try_cast("double"), f2.try_cast("double")
    inf = F.lit(float("inf"))
    dec1, dec2 = f1.rlike(_DECIMAL), f2.rlike(_DECIMAL)
    overflow1 = dec1 & ~(F.abs(x) < inf)
    overflow2 = dec2 & ~(F.abs(y) < inf)
    nonfinite = f1.rlike(_NONFINITE) | f2.rlike(_NONFINITE) | overflow1 | overflow2
    reason = (
        F.when(t == "", F.lit("blank"))
        .when(~t.contains(","), F.lit("one_field"))
        .when(nonfinite, F.lit("not_finite"))
        .when(~(dec1 & dec2), F.lit("not_a_number"))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, x).alias("x"),
        F.when(ok, y).alias("y"),
        reason.alias("reason"),
    )
