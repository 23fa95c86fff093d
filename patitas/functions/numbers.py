"""Numeric cleansing: lenient money and measure parsing, strict casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal: optional sign, digits with an optional fraction.
# ``try_cast`` alone would also accept exponents such as "1e3".
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

#: Characters around a typed value that mean nothing (``trim`` alone removes spaces only).
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_white_space(c: Column) -> Column:
    """Text without white space at either end."""
    return F.trim(c, F.lit(WHITE_SPACE))


def to_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed plain decimal text as ``decimal(p,s)`` rounded half up; else NULL.

    Overflowing values are NULL too.
    """
    t = strip_white_space(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def clean_numeric(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Measure with a decimal comma: every comma becomes a dot, then ``to_decimal``."""
    return to_decimal(F.replace(c.cast("string"), F.lit(","), F.lit(".")), precision, scale)


def clean_money(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Amount text: the euro sign is removed, then as ``clean_numeric``.

    "25,50€" -> 25.50 and "-5" -> -5.00; thousands separators ("1.234,50€")
    and other currencies ("$30") give NULL.
    """
    no_euro = F.replace(c.cast("string"), F.lit("€"), F.lit(""))
    return clean_numeric(no_euro, precision, scale)


def strict(parsed: Column, raw: Column, what: str) -> Column:
    """Fail the query when a non-NULL raw value did not parse.

    Spark evaluates this inside the task, so a bad value stops the job before
    anything downstream is written.
    """
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), raw.cast("string"))),
    ).otherwise(parsed)


def strict_decimal(c: Column, what: str, precision: int = 10, scale: int = 2) -> Column:
    """Text as ``decimal(p,s)``, failing the job on unparseable input."""
    return strict(c.try_cast(f"decimal({precision},{scale})"), c, what)


def strict_integer(c: Column, what: str) -> Column:
    """Integer text as ``bigint``, failing the job on anything else."""
    t = F.trim(c)
    return strict(F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint")), c, what)


def zero() -> Column:
    """0.00 as decimal(20,2), the type of widened money sums."""
    return F.lit(0).cast("decimal(20,2)")


def money_sum(c: str) -> Column:
    """Sum of a decimal(10,2) column widened to (20,2); 0.00 when all NULL."""
    return F.coalesce(F.sum(c).cast("decimal(20,2)"), zero())
