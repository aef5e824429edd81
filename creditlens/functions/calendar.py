"""Snapshot calendars ("spines") and the grid arithmetic used to place events
on them.

A spine is a regular grid of snapshot dates: every day, every Monday or every
month start. Its bounds are computed once from `as_of` on the driver (plain
date arithmetic, constant-folded into the plan). Per-row alignment to the grid
(`Grain.ceil`, `Grain.floor`, ...) is built-in column arithmetic, so placing
billions of events on a calendar never needs a join against it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import as_date, col, midnight


def to_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def add_months(d: _dt.date, months: int) -> _dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = [31, 29 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 28,
            31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return _dt.date(year, month, min(d.day, last))


def next_monday_on_or_after(d: _dt.date) -> _dt.date:
    return d + _dt.timedelta(days=(7 - d.weekday()) % 7)


def last_monday_on_or_before(d: _dt.date) -> _dt.date:
    return d - _dt.timedelta(days=d.weekday())


@dataclass(frozen=True)
class Grain:
    """A snapshot grid: 'day', 'week' (Mondays) or 'month' (month starts)."""

    unit: str

    @property
    def interval(self) -> Column:
        return F.expr({"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}[self.unit])

    def ceil(self, d) -> Column:
        """First grid date on or after date `d`."""
        d = col(d)
        if self.unit == "day":
            return d
        if self.unit == "week":
            return F.next_day(F.date_sub(d, 1), "Mon")
        return F.when(F.dayofmonth(d) == 1, d).otherwise(F.trunc(F.add_months(d, 1), "MM"))

    def floor(self, d) -> Column:
        """Last grid date on or before date `d`."""
        d = col(d)
        if self.unit == "day":
            return d
        if self.unit == "week":
            return F.date_sub(F.next_day(d, "Mon"), 7)
        return F.trunc(d, "MM")

    def next(self, d) -> Column:
        """The grid date after grid date `d`."""
        d = col(d)
        if self.unit == "day":
            return F.date_add(d, 1)
        if self.unit == "week":
            return F.date_add(d, 7)
        return F.add_months(d, 1)

    def prev(self, d) -> Column:
        d = col(d)
        if self.unit == "day":
            return F.date_sub(d, 1)
        if self.unit == "week":
            return F.date_sub(d, 7)
        return F.add_months(d, -1)

    def sequence(self, start, end) -> Column:
        """Grid dates from grid date `start` to `end` inclusive (empty if
        start > end, where Spark's `sequence` would count down)."""
        s, e = col(start), col(end)
        return F.when(s <= e, F.sequence(s, e, self.interval)).otherwise(F.array().cast("array<date>"))


DAY, WEEK, MONTH = Grain("day"), Grain("week"), Grain("month")


@dataclass(frozen=True)
class Spine:
    """Snapshot dates `first`, ..., `last` on a grain's grid."""

    grain: Grain
    first: _dt.date
    last: _dt.date

    @property
    def lo(self) -> Column:
        return as_date(self.first)

    @property
    def hi(self) -> Column:
        return as_date(self.last)

    def dates(self) -> list[_dt.date]:
        out, d = [], self.first
        while d <= self.last:
            out.append(d)
            if self.grain.unit == "day":
                d = d + _dt.timedelta(days=1)
            elif self.grain.unit == "week":
                d = d + _dt.timedelta(days=7)
            else:
                d = add_months(d, 1)
        return out

    def frame(self, spark: SparkSession, name: str = "snapshot_date") -> DataFrame:
        """The spine as a one-column DataFrame (a few hundred rows at most)."""
        return spark.range(1).select(F.explode(self.grain.sequence(self.lo, self.hi)).alias(name))


def daily_spine(as_of, days: int) -> Spine:
    """`days + 1` dates ending at `as_of`."""
    a = to_date(as_of)
    return Spine(DAY, a - _dt.timedelta(days=days), a)


def weekly_spine(as_of, lookback_days: int = 365) -> Spine:
    """Mondays from the second Monday on or after `as_of - lookback` through
    `as_of` (51 or 52 dates for a year)."""
    a = to_date(as_of)
    first = next_monday_on_or_after(a - _dt.timedelta(days=lookback_days)) + _dt.timedelta(days=7)
    return Spine(WEEK, first, last_monday_on_or_before(a))


def monthly_spine(as_of, months: int = 24) -> Spine:
    """Month starts from `months` months before `as_of`'s month to its month."""
    a = to_date(as_of)
    last = a.replace(day=1)
    return Spine(MONTH, add_months(last, -months), last)


def mondays_before(as_of, count: int) -> list[_dt.date]:
    """The `count` Mondays on or before `as_of`, newest first."""
    m = last_monday_on_or_before(to_date(as_of))
    return [m - _dt.timedelta(days=7 * i) for i in range(count)]


def first_midnight_at_or_after(ts) -> Column:
    """The first date whose midnight is at or after instant `ts`."""
    t = col(ts)
    d = F.to_date(t)
    return F.when(midnight(d) == t, d).otherwise(F.date_add(d, 1))


def snapshots_of_event(ts, spine: Spine, period_days, candidates: int = 1) -> Column:
    """Snapshot dates s of `spine` whose trailing period (s - n days, s]
    contains instant `ts`, as an array (usually one date; two for 30-day
    windows on month starts, none when an event falls in a gap)."""
    g = spine.grain
    # The first spine date on or after the event; a single-date spine (a
    # to-date period longer than a day) starts at its only date.
    first = F.greatest(g.ceil(first_midnight_at_or_after(ts)), spine.lo)
    cands = [first]
    for _ in range(candidates - 1):
        cands.append(g.next(cands[-1]))
    n = period_days if isinstance(period_days, Column) else F.lit(int(period_days))
    arr = F.array(*cands)
    return F.filter(
        arr,
        lambda s: (s >= spine.lo)
        & (s <= spine.hi)
        & (F.timestamp_add("DAY", -n, midnight(s)) < col(ts))
        & (midnight(s) >= col(ts)),
    )
