"""Column expressions shared by the operators.  All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SESSION = "user_session"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_session(c: str | Column = SESSION) -> Column:
    """True for a usable session id: neither NULL nor the empty string."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def is_type(name: str, c: str | Column = "event_type") -> Column:
    """Exact, case-sensitive event type test that is False (never NULL) for NULL types."""
    return F.coalesce(col_(c) == F.lit(name), F.lit(False))


def non_blank(c: str | Column) -> Column:
    """The value, or NULL when it is NULL or empty (for distinct counts of names)."""
    c = col_(c)
    return F.when(c != F.lit(""), c)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(col_(num).cast("double"), col_(den).cast("double")),
                      F.lit(0.0))


def zero_if_missing(c: str | Column) -> Column:
    """Double value with NULL and NaN mapped to 0.0."""
    d = col_(c).cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d)


def finite_or_zero(c: str | Column) -> Column:
    """Double value with NULL, NaN and +-infinity mapped to 0.0."""
    d = col_(c).cast("double")
    bad = d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(d)


def round_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` places and store as decimal(precision, scale)."""
    return F.round(col_(c), scale).cast(f"decimal({precision},{scale})")


def utc_day_start(day: str) -> Column:
    """Timestamp of 00:00:00 UTC on ``day`` (yyyy-MM-dd); the session zone must be UTC."""
    return F.to_timestamp(F.lit(day + " 00:00:00"))


def half_even_text(c: str | Column, places: int) -> Column:
    """Decimal text with exactly ``places`` decimals, rounded half to even."""
    rounded = F.bround(col_(c).cast("decimal(38,10)"), places)
    return rounded.cast(f"decimal(38,{places})").cast("string")


EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_event_time(c: str | Column) -> Column:
    """Event time from text such as '2019-10-01 00:00:00 UTC': the first 19
    characters parsed as yyyy-MM-dd HH:mm:ss in the session zone (UTC), NULL
    when they do not parse."""
    return F.try_to_timestamp(F.substring(col_(c), 1, 19), F.lit(EVENT_TIME_FORMAT))
