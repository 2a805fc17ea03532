"""Column rules for text values: tidy, cast without failing, clean, default.

All rules are built-in Spark expressions, so they stay inside whole-stage
code generation.  A cast accepts only a *plain literal* of its type and gives
NULL for anything else; none of them ever fails the job on a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def count_of(col: Column | str) -> Column:
    """Number of elements of an array, 0 when it is NULL (in any ANSI mode)."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def tidy(col: Column | str) -> Column:
    """Trimmed text, NULL when empty."""
    t = F.trim(_c(col))
    return F.when(t != "", t)


def as_bigint(col: Column | str) -> Column:
    """Plain integer text within 64 bits as bigint, else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def as_int(col: Column | str) -> Column:
    """Plain integer text within 32 bits as int, else NULL ('2.0' gives NULL)."""
    t = F.trim(_c(col))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def as_decimal(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal text (sign, digits, optional point) as decimal, half-up.

    Text with more than ``scale`` decimals rounds half up; text that does
    not fit gives NULL.
    """
    t = F.trim(_c(col))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def as_iso_date(col: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` date, optionally followed by a time, else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(ISO_DATE_PREFIX), F.substring(t, 1, 10).try_cast("date"))


def as_instant(col: Column | str) -> Column:
    """ISO-8601 date-time with optional fraction and offset as a timestamp.

    Text without an offset is read as UTC; anything else gives NULL.
    """
    t = F.trim(_c(col))
    zoned = F.when(t.rlike(HAS_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def is_exactly_true(col: Column | str) -> Column:
    """True exactly when the trimmed text is ``true``; never NULL."""
    return F.trim(_c(col)).eqNullSafe(F.lit("true"))


def clean_amount(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Strip currency signs and separators, keep a leading minus, cast.

    Every character but digits and ``.`` is removed; a ``-`` is kept when it
    comes before all digits.  ``-$1,234.56`` gives -1234.56 and ``N/A``
    gives NULL.
    """
    t = _c(col)
    negative = F.regexp_extract(t, r"^[^0-9]*-", 0) != ""
    digits = F.regexp_replace(t, r"[^0-9.]", "")
    signed = F.when(negative, F.concat(F.lit("-"), digits)).otherwise(digits)
    return as_decimal(F.when(digits != "", signed), precision, scale)


def positive_amount(col: Column | str) -> Column:
    """True when the text is a plain decimal greater than zero, of any length; never NULL."""
    t = F.trim(_c(col))
    positive = t.rlike(DECIMAL_TEXT) & ~t.startswith("-") & t.rlike("[1-9]")
    return F.coalesce(positive, F.lit(False))


def with_default(col: Column | str, default: str = "UNKNOWN") -> Column:
    """The value, or ``default`` when it is NULL."""
    return F.coalesce(_c(col), F.lit(default))


def cast_text(col: Column | str, spark_type: str) -> Column:
    """Cast text to a Spark SQL type with the plain-literal rules above."""
    t = spark_type.strip().lower()
    if t in ("string", "varchar", "text"):
        return _c(col)
    if t in ("bigint", "long"):
        return as_bigint(col)
    if t in ("int", "integer"):
        return as_int(col)
    if t.startswith("decimal"):
        inner = t[t.find("(") + 1 : t.find(")")] if "(" in t else "10,0"
        p, s = (int(x) for x in inner.split(","))
        return as_decimal(col, p, s)
    if t == "date":
        return as_iso_date(col)
    if t == "timestamp":
        return as_instant(col)
    if t == "boolean":
        return is_exactly_true(col)
    if t == "double":
        tt = F.trim(_c(col))
        return F.when(tt.rlike(DECIMAL_TEXT), tt.try_cast("double"))
    return _c(col).try_cast(spark_type)
