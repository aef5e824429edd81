"""Scalar column expressions shared by the operators.

Each time-boundary rule is defined once here: when an invoice is open at a
tick, when a timestamp falls inside a trailing period, and how whole days
between two instants are counted. All expressions are built-in Spark
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names of the invoice table used throughout.
AMOUNT = "approved_accounts_receivable_amount"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A literal date (accepts `datetime.date` or ISO text)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def midnight(date_col) -> Column:
    """The TIMESTAMP_NTZ at the start of a date."""
    return col(date_col).cast("timestamp_ntz")


def dollars(cents) -> Column:
    """Exact division of integer cents by 100, as DOUBLE."""
    return (col(cents).cast("double") / F.lit(100.0)).cast("double")


def whole_dollars(cents_name: str) -> Column:
    """Cents divided by 100 and truncated toward zero (integer division)."""
    return F.expr(f"`{cents_name}` div 100")


def int_div(name: str, divisor: int) -> Column:
    """Integer division truncated toward zero of a named column."""
    return F.expr(f"`{name}` div {int(divisor)}")


def whole_days(start, end) -> Column:
    """Complete 24-hour days from `start` to `end`, truncated toward zero
    (negative when `end` precedes `start`)."""
    return F.timestamp_diff("DAY", col(start), col(end))


def open_at(tick_ts, approved="approved_date", paid="paid_date") -> Column:
    """An invoice is open at instant `tick_ts` when approved strictly before it
    and not paid before it: approved < t and (paid is NULL or paid >= t)."""
    a, p, t = col(approved), col(paid), col(tick_ts)
    return a.isNotNull() & (a < t) & (p.isNull() | (p >= t))


def in_period(ts, end_ts, length_days) -> Column:
    """`ts` falls in the trailing period (end - n days, end]."""
    t, e = col(ts), col(end_ts)
    n = length_days if isinstance(length_days, Column) else F.lit(int(length_days))
    start = F.timestamp_add("DAY", -n, e)
    return t.isNotNull() & (t > start) & (t <= e)


def ceil_to(x, multiple: int, decimals: int = 6) -> Column:
    """Round up to a multiple, after rounding away floating noise."""
    return (F.ceil(F.round(col(x), decimals) / F.lit(float(multiple))) * F.lit(multiple)).cast("long")


def at_least(x, floor: float) -> Column:
    """Lower clamp that keeps NULL as NULL (unlike `greatest`)."""
    c = col(x)
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)


def safe_ratio(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def display_round(x, places: int = 2) -> Column:
    """Rounded for display: scaled, taken to the nearest whole number (halves to
    the even one) and scaled back."""
    scale = F.lit(float(10**places))
    return F.rint(col(x).cast("double") * scale) / scale


def finite_or_null(x) -> Column:
    """NaN and infinities become NULL (written as empty in reports)."""
    c = col(x)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def contains_text(text, pattern: str) -> Column:
    """Case-sensitive substring test; NULL or empty text never matches."""
    c = col(text)
    return F.coalesce(c.contains(pattern) & (F.length(c) > 0), F.lit(False))
