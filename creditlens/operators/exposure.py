"""Exposure history: what each debtor owed on each day, and its limit.

Open volume at a tick follows one rule (see `functions.columns.open_at`):
approved strictly before the tick and not paid before it. For midnight ticks
an invoice is therefore open on the dates date(approved)+1 .. date(paid).
Limits are end-of-day: a change made during day s already holds on s.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.config import DEFAULT_HORIZONS, DEFAULT_POLICY, LimitPolicy
from creditlens.functions.calendar import DAY, WEEK, Grain, daily_spine, to_date, weekly_spine
from creditlens.functions.columns import AMOUNT, as_date, dollars, midnight
from creditlens.operators.intervals import attach_registrations, dedupe_by, in_force, open_balance, open_runs, window_peaks
from creditlens.operators.skew import key_counts, split_join
from creditlens.sources.tables import Tables

ACTIVE = "active"


def active_debtors(debtors: DataFrame) -> DataFrame:
    """Debtors whose status is exactly 'active' (case and blanks count)."""
    return debtors.where(F.col("status") == F.lit(ACTIVE))


def _ids_frame(df_or_ids, spark_df: DataFrame, name: str = "id") -> DataFrame | None:
    if df_or_ids is None:
        return None
    if isinstance(df_or_ids, DataFrame):
        return df_or_ids.select(F.col(df_or_ids.columns[0]).alias(name)).distinct()
    ids = [df_or_ids] if isinstance(df_or_ids, str) else list(df_or_ids)
    return spark_df.sparkSession.createDataFrame([(i,) for i in ids], f"{name} string")


def of_debtors(invoices: DataFrame, ids) -> DataFrame:
    """The invoices of chosen debtors (all when `ids` is None), before anything
    is shuffled. A list of ids reaches the scan as a filter."""
    if ids is None:
        return invoices
    if isinstance(ids, DataFrame):
        return invoices.join(_ids_frame(ids, invoices, "debtor_id"), "debtor_id", "left_semi")
    return invoices.where(F.col("debtor_id").isin([ids] if isinstance(ids, str) else list(ids)))


def open_intervals_at_midnight(invoices: DataFrame, grain: Grain, approved: Column, paid: Column) -> tuple:
    """First and last grid dates on which an invoice is open at midnight."""
    first = grain.ceil(F.date_add(F.to_date(approved), 1))
    last = grain.floor(F.to_date(paid))
    return first, last


def daily_open_runs(
    invoices: DataFrame,
    first_date: _dt.date,
    last_date: _dt.date,
    keep: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Open volume per debtor at the midnights from `first_date` to `last_date`, as
    runs without change: (debtor_id, run_start, run_end, open_count, open_amount
    cents). `unique`: the invoice rows are already free of repeats."""
    lo, hi = as_date(first_date), as_date(last_date)
    inv = dedupe_by(
        invoices.where(
            F.col("approved_date").isNotNull()
            & (F.col("approved_date") < midnight(hi))
            & (F.col("paid_date").isNull() | (F.col("paid_date") >= midnight(lo)))
        ).select("id", "debtor_id", AMOUNT, "approved_date", "paid_date"),
        unique=unique,
    )
    first, last = open_intervals_at_midnight(inv, DAY, F.col("approved_date"), F.col("paid_date"))
    return open_runs(inv, ["debtor_id"], first, last, F.col(AMOUNT), DAY, lo, hi, keep=keep)


def daily_open_volume(invoices: DataFrame, first_date: _dt.date, last_date: _dt.date, keep: DataFrame | None = None,
                      unique: bool = False) -> DataFrame:
    """The same as one row per midnight with anything open: (debtor_id,
    snapshot_date, open_count, open_amount cents)."""
    runs = daily_open_runs(invoices, first_date, last_date, keep, unique)
    return runs.select("debtor_id", F.explode(F.sequence("run_start", "run_end")).alias("snapshot_date"), "open_count", "open_amount")


def open_volume_trailing(t: Tables, as_of, days: int = DEFAULT_HORIZONS.trailing_days, ids=None) -> DataFrame:
    """Daily open volume of active debtors on the `days + 1` dates ending at
    `as_of`; dates with nothing open are absent. Optional `ids` restricts the
    debtors (a list or a one-column DataFrame)."""
    spine = daily_spine(as_of, days)
    keep = active_debtors(t.debtors).select(F.col("id").alias("debtor_id"))
    chosen = _ids_frame(ids, t.debtors, "debtor_id")
    if chosen is not None:
        keep = keep.join(chosen, "debtor_id", "left_semi")
    invoices = of_debtors(t.invoices, ids)
    vol = daily_open_volume(invoices, spine.first, spine.last, keep=keep, unique=t.unique_invoices)
    return vol.select(
        F.col("debtor_id").alias("id"), "snapshot_date", dollars("open_amount").alias("approved_amount")
    )


def limit_history_trailing(t: Tables, as_of, days: int = DEFAULT_HORIZONS.trailing_days, ids=None) -> DataFrame:
    """Limit in force for every debtor with limit history (any status) on the
    `days + 1` dates ending at `as_of`; NULL limits are ignored."""
    spine = daily_spine(as_of, days)
    hist = t.debtors_history.where(F.col("debtor_limit").isNotNull() & F.col("original_id").isNotNull())
    chosen = _ids_frame(ids, t.debtors_history, "original_id")
    if chosen is not None:
        hist = hist.join(chosen, "original_id", "left_semi")
    hist = hist.where(F.to_date("created_at") <= spine.hi)
    lim = in_force(
        hist, "original_id", F.to_date("created_at"), "debtor_limit",
        [F.col("created_at")], spine.lo, spine.hi,
    )
    return lim.select("original_id", "snapshot_date", dollars("debtor_limit").alias("debtor_limit"))


def limit_history_trailing_with_nulls(t: Tables, as_of, ids, days: int = DEFAULT_HORIZONS.trailing_days) -> DataFrame:
    """Every distinct history row of the chosen debtors effective by each of
    the `days + 1` dates ending at `as_of`, NULL limits included (cents)."""
    spine = daily_spine(as_of, days)
    chosen = _ids_frame(ids, t.debtors_history, "original_id")
    rows = (
        t.debtors_history.join(chosen, "original_id", "left_semi")
        .select("original_id", "debtor_limit", "created_at")
        .distinct()
    )
    start = F.greatest(F.to_date("created_at"), spine.lo)
    return rows.select(
        "original_id", "debtor_limit", "created_at",
        F.explode(DAY.sequence(start, spine.hi)).alias("snapshot_date"),
    )


def limit_changes(history: DataFrame) -> DataFrame:
    """Each distinct limit change with the limit it replaced, per debtor in
    order of time (two changes at one instant: the smaller first).

    The ordering is split by day, so a debtor with a large share of all
    history rows is spread over many tasks: within a (debtor, day) the
    previous row is a `lag`; the first row of a day takes the last row of
    the debtor's previous day with changes, found by a `lag` over one row
    per (debtor, day).
    """
    from pyspark.sql import Window

    rows = (
        history.where(F.col("debtor_limit").isNotNull())
        .select("original_id", "created_at", "debtor_limit")
        .distinct()
        .withColumn("_day", F.to_date("created_at"))
    )
    within = Window.partitionBy("original_id", "_day").orderBy("created_at", "debtor_limit")
    ranked = rows.select(
        "*",
        F.lag("debtor_limit").over(within).alias("_prev"),
        F.row_number().over(within).alias("_pos"),
    )
    days = Window.partitionBy("original_id").orderBy("_day")
    last_of_day = rows.groupBy("original_id", "_day").agg(
        F.max(F.struct("created_at", "debtor_limit")).alias("_last"))
    carry = last_of_day.select(
        "original_id", "_day", F.lag(F.col("_last.debtor_limit")).over(days).alias("_carry"))
    j = ranked.join(carry, ["original_id", "_day"])
    return j.select(
        "original_id", "created_at", "debtor_limit",
        F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev")).alias("previous_debtor_limit"),
    )


def limit_change_uptake(t: Tables, as_of, days: int = 30) -> DataFrame:
    """For each limit change up to `as_of`, the debtor's highest open volume on the
    `days` midnights up to the day of the change and on those after it: were raised
    limits used, and lowered ones respected?

    Of several limits set at one instant the largest counts; a change is a limit
    that differs from the one before. Midnights after `as_of` don't count, and
    `days_after` says how many remain. Amounts are dollars; invoices without an
    amount add nothing.
    """
    a = as_date(as_of)
    kept = t.debtors_history.where(F.col("debtor_limit").isNotNull() & (F.to_date("created_at") <= a)).groupBy(
        "original_id", "created_at").agg(F.max("debtor_limit").alias("debtor_limit"))
    day = F.to_date("created_at")
    changes = limit_changes(kept).where(F.col("debtor_limit") != F.col("previous_debtor_limit")).select(
        F.col("original_id").alias("debtor_id"), "created_at", "debtor_limit", "previous_debtor_limit",
        F.date_sub(day, days - 1).alias("_before"), day.alias("_day"), F.date_add(day, 1).alias("_after"),
        F.least(F.date_add(day, days), a).alias("_until")).checkpoint()
    span = changes.agg(F.min("_before").alias("first"), F.max("_until").alias("last")).first()
    if span["first"] is None:
        span = {"first": to_date(as_of), "last": to_date(as_of)}
    # Used for both windows, and one row per debtor and change of balance.
    runs = daily_open_runs(t.invoices, span["first"], span["last"], keep=changes.select("debtor_id"), unique=t.unique_invoices).checkpoint()
    both = window_peaks(runs, ["debtor_id"], changes, "_before", "_day", "_peak_before")
    both = window_peaks(runs, ["debtor_id"], both, "_after", "_until", "_peak_after")
    after = F.datediff("_until", "_day").cast("int")
    peak_after = F.when(after > 0, F.coalesce("_peak_after", F.lit(0)))
    raised = F.col("debtor_limit") > F.col("previous_debtor_limit")
    return both.select(
        F.col("debtor_id").alias("original_id"), F.col("created_at").alias("changed_at"),
        dollars("previous_debtor_limit").alias("previous_limit"), dollars("debtor_limit").alias("new_limit"),
        dollars(F.coalesce("_peak_before", F.lit(0))).alias("peak_before"), dollars(peak_after).alias("peak_after"),
        after.alias("days_after"), F.when(raised, peak_after > F.col("previous_debtor_limit")).alias("raise_used"),
        F.when(~raised, peak_after < F.col("debtor_limit")).alias("cut_respected"))


def latest_limit_per_debtor(t: Tables) -> DataFrame:
    """Newest known limit of each debtor's history beside its live limit."""
    latest = (
        t.debtors_history.where(F.col("debtor_limit").isNotNull())
        .groupBy("original_id")
        .agg(F.max(F.struct("created_at", "debtor_limit")).alias("_w"))
        .select("original_id", F.col("_w.debtor_limit").alias("history_limit"),
                F.col("_w.created_at").alias("changed_at"))
    )
    live = t.debtors.select(F.col("id").alias("original_id"), F.col("debtor_limit").alias("live_limit"))
    return latest.join(live, "original_id", "left").select(
        "original_id", "history_limit", "changed_at", "live_limit",
        F.coalesce(F.col("history_limit") == F.col("live_limit"), F.lit(False)).alias("matches"),
    )


def lifetime_ticks(debtors: DataFrame, as_of) -> DataFrame:
    """Per debtor the daily ticks created_at + k days up to as_of midnight,
    as the debtor's time of day (`tod_micros`) and the date range
    [first_tick, last_tick] of the tick dates."""
    a = as_date(as_of)
    tod = F.timestamp_diff("MICROSECOND", midnight(F.to_date("created_at")), F.col("created_at"))
    last = F.when(tod == 0, a).otherwise(F.date_sub(a, 1))
    return debtors.where(F.col("created_at") <= midnight(a)).select(
        "id", tod.alias("tod_micros"), F.to_date("created_at").alias("first_tick"), last.alias("last_tick")
    )


def open_volume_lifetime_for(t: Tables, debtors: DataFrame, as_of) -> DataFrame:
    """Daily open volume since onboarding for the given debtors (id,
    created_at). Ticks keep the onboarding time of day; shifting every
    timestamp back by that offset turns them into midnight ticks."""
    ticks = lifetime_ticks(debtors, as_of)
    a = as_date(as_of)
    inv = (
        t.invoices.where(F.col("approved_date").isNotNull() & (F.col("approved_date") < midnight(a)))
        .select("id", "debtor_id", AMOUNT, "approved_date", "paid_date")
    )
    # Only the given debtors' invoices are de-duplicated: the join comes
    # first. A hot debtor's invoices are split over several tasks for it.
    joined = dedupe_by(split_join(inv, ticks.withColumnRenamed("id", "debtor_id"), "debtor_id", "inner", "id",
                                  counts=key_counts(t.invoices, "debtor_id")))
    approved = F.timestamp_add("MICROSECOND", -F.col("tod_micros"), F.col("approved_date"))
    paid = F.timestamp_add("MICROSECOND", -F.col("tod_micros"), F.col("paid_date"))
    first, last = open_intervals_at_midnight(joined, DAY, approved, paid)
    vol = open_balance(joined, ["debtor_id"], first, last, F.col(AMOUNT), DAY,
                       F.col("first_tick"), F.col("last_tick"))
    return vol.select(F.col("debtor_id").alias("id"), "snapshot_date", dollars("open_amount").alias("approved_amount"),
                      F.col("open_amount").alias("approved_cents"))


def limit_history_for(t: Tables, debtors: DataFrame, as_of) -> DataFrame:
    """Limit in force on every date from each given debtor's onboarding date
    to `as_of` (id, created_at in `debtors`)."""
    a = as_date(as_of)
    hist = t.debtors_history.where(F.col("debtor_limit").isNotNull()).join(
        debtors.select(F.col("id").alias("original_id"), F.to_date("created_at").alias("_from")), "original_id"
    ).where(F.to_date("created_at") <= a)
    lim = in_force(hist, "original_id", F.to_date("created_at"), "debtor_limit",
                   [F.col("created_at")], F.col("_from"), a)
    return lim.select(F.col("original_id").alias("id"), "snapshot_date",
                      dollars("debtor_limit").alias("debtor_limit"), F.col("debtor_limit").alias("limit_cents"))


def eastern_wall(ts: Column, tz: str) -> Column:
    """UTC wall time converted to wall time in zone `tz` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


RUN = "run_date"


def run_dates(as_of) -> list[_dt.date]:
    """One as-of date, or a sequence of them (model runs), as a list of dates."""
    if isinstance(as_of, (list, tuple)):
        return [to_date(r) for r in as_of]
    return [to_date(as_of)]


def with_runs(df: DataFrame, runs, applies=None) -> DataFrame:
    """Each row once per run date r for which `applies(r)` holds, in column
    run_date. The run list is a short, fixed parameter, so this is a bounded
    explode of a literal array on each row, not a join."""
    if len(runs) == 1:
        # One run: a constant column and a plain filter, which Catalyst can
        # fold and push into the scan.
        r = as_date(runs[0])
        out = df if applies is None else df.where(applies(r))
        return out.select("*", r.alias(RUN))
    arr = F.array(*[as_date(r) for r in runs])
    if applies is not None:
        arr = F.filter(arr, applies)
    return df.select("*", F.explode(arr).alias(RUN))


def per_run(runs, value_of) -> Column:
    """A date worked out on the driver for each run date, looked up by the
    row's run_date (a literal map with one entry per run)."""
    if len(runs) == 1:
        return as_date(value_of(runs[0]))
    pairs = []
    for r in runs:
        pairs += [as_date(r), as_date(value_of(r))]
    return F.element_at(F.create_map(*pairs), F.col(RUN))


def _model_intervals(invoices: DataFrame, policy: LimitPolicy) -> DataFrame:
    """First and last midnight in the model's zone at which each invoice is open."""
    inv = dedupe_by(invoices.where(F.col("approved_date").isNotNull()).select("id", "debtor_id", AMOUNT, "approved_date", "paid_date"))
    first, last = open_intervals_at_midnight(
        inv, DAY, eastern_wall(F.col("approved_date"), policy.timezone), eastern_wall(F.col("paid_date"), policy.timezone))
    return inv.select("debtor_id", F.to_date("approved_date").alias("approved_on"), first.alias("open_from"),
                      last.alias("open_until"), F.col(AMOUNT).alias("amount")).where("open_until IS NULL OR open_from <= open_until")


def model_open_intervals(invoices: DataFrame, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """When each debtor's invoices were open, by midnight in the model's zone:
    debtor_id, approved_on (UTC), open_from, open_until (NULL: still open), and the
    number and summed cents of the invoices that share these dates.

    All that the limit model asks about open volume can be answered from this table,
    which `store_open_intervals` writes once for its weekly pass, refit and replays.
    """
    return _model_intervals(invoices, policy).groupBy("debtor_id", "approved_on", "open_from", "open_until").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount"))


def store_open_intervals(t: Tables, path: str, policy: LimitPolicy = DEFAULT_POLICY, since: _dt.date | None = None) -> Tables:
    """Write the interval table to `path` and return tables whose model queries read
    it instead of the invoices. `since` leaves out invoices approved before it."""
    invoices = t.invoices if since is None else t.invoices.where(F.col("approved_date") >= midnight(as_date(since)))
    model_open_intervals(invoices, policy).write.parquet(path)
    return replace(t, open_intervals=t.invoices.sparkSession.read.parquet(path))


def first_model_day(runs, policy: LimitPolicy = DEFAULT_POLICY) -> _dt.date:
    """The earliest approval date that any of the runs looks at."""
    return min(run_dates(runs)) - _dt.timedelta(days=policy.invoice_cutoff_days)


#: Several runs repeat the intervals; a task gets about so many of the repeated rows.
ROWS_PER_TASK = 1_000_000


def _run_parts(stored: DataFrame, runs: int = 1, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Into how many tasks the stored rows of several runs are split, if each is
    repeated for `runs` of them: more for more rows, so that the memory of a task
    doesn't grow with the table."""
    usual = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, stored.count() * runs // rows_per_task + 1)


def model_open_volume_runs(t: Tables, runs, grain: Grain, bounds, policy: LimitPolicy,
                           keep: DataFrame | None = None) -> DataFrame:
    """Open volume per run and debtor at midnight in the model's zone on each
    grid date of the run's calendar, counting only invoices approved since
    the run date - cutoff days. `bounds(r)` gives a run's (first, last) grid
    dates; `keep`, if given, holds (run_date, debtor_id) pairs.

    All runs share one scan, of the stored intervals if `t` has them: a row is
    repeated once per run whose cutoff it passes, and the events are pre-aggregated
    per (run, debtor, tick). Returns: run_date, debtor_id, tick_date, open_count
    (of rows), open_amount."""
    runs = run_dates(runs)
    earliest = first_model_day(runs, policy)
    rows = t.open_intervals
    if rows is None:
        rows = _model_intervals(t.invoices.where(F.col("approved_date") >= midnight(as_date(earliest))), policy)
    rows = with_runs(rows.where(F.col("approved_on") >= as_date(earliest)), runs,
                     lambda r: F.col("approved_on") >= F.date_sub(r, policy.invoice_cutoff_days))
    if len(runs) > 1 and t.open_intervals is not None:
        rows = rows.repartition(_run_parts(t.open_intervals, len(runs)), RUN, "debtor_id")
    lo = per_run(runs, lambda r: bounds(r)[0])
    hi = per_run(runs, lambda r: bounds(r)[1])
    return open_balance(rows, [RUN, "debtor_id"], grain.ceil("open_from"), grain.floor("open_until"), F.col("amount"), grain, lo, hi,
                        keep=keep, date_name="tick_date")


def model_open_volume(t: Tables, as_of, grain: Grain, first_date, last_date, policy: LimitPolicy,
                      keep: DataFrame | None = None) -> DataFrame:
    """Open volume per debtor at midnight in the model's zone on each grid
    date in [first_date, last_date], counting only invoices approved since
    as_of - cutoff days: (debtor_id, tick_date, open_count, open_amount)."""
    if keep is not None:
        keep = with_runs(keep.select("debtor_id"), [as_of])
    vol = model_open_volume_runs(t, [as_of], grain, lambda r: (to_date(first_date), to_date(last_date)), policy, keep)
    return vol.drop(RUN)


def _model_rows(t: Tables, vol: DataFrame, report_date: Column) -> DataFrame:
    deb = active_debtors(t.debtors).select(
        "id", "name", "rating", dollars("approved_total").alias("current_approved_total"), "debtor_limit"
    ).distinct()
    rows = vol.join(deb, vol.debtor_id == deb.id).select(
        RUN, "id", "name", "rating", "current_approved_total", "debtor_limit",
        report_date.alias("report_date"), dollars("open_amount").alias("approved_amount"),
    )
    rows = attach_registrations(rows, t.brokers)
    return rows.select(RUN, "id", "name", "mc", "dot", "rating", "current_approved_total", "debtor_limit",
                       "report_date", "approved_amount")


def open_volume_weekly_runs(t: Tables, runs, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Model input for each run date: each active debtor registration's open
    volume at every Monday 00:00 in the model's zone over the year before
    the run; report_date is the Sunday before."""
    runs = run_dates(runs)
    keep = with_runs(active_debtors(t.debtors).select(F.col("id").alias("debtor_id")), runs)

    def bounds(r):
        spine = weekly_spine(r, policy.weekly_lookback_days)
        return spine.first, spine.last

    vol = model_open_volume_runs(t, runs, WEEK, bounds, policy, keep=keep)
    return _model_rows(t, vol, F.date_sub("tick_date", 1))


def open_volume_weekly_eastern(t: Tables, as_of, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Model input: each active debtor registration's open volume at every
    Monday 00:00 in the model's zone over the last year; report_date is the
    Sunday before."""
    return open_volume_weekly_runs(t, [as_of], policy).drop(RUN)


def open_volume_recent_runs(t: Tables, runs, ids: DataFrame, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Second-pass model input: open volume at midnight in the model's zone on
    each of the last `recent_days + 1` dates of each run, for the
    (run_date, id) pairs in `ids`."""
    runs = run_dates(runs)
    keep = with_runs(active_debtors(t.debtors).select(F.col("id").alias("debtor_id")), runs).join(
        ids.select(RUN, F.col("id").alias("debtor_id")).distinct(), [RUN, "debtor_id"], "left_semi"
    )

    def bounds(r):
        spine = daily_spine(r, policy.recent_days)
        return spine.first, spine.last

    vol = model_open_volume_runs(t, runs, DAY, bounds, policy, keep=keep)
    return _model_rows(t, vol, F.col("tick_date"))


def open_volume_recent_daily(t: Tables, as_of, ids: DataFrame, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Second-pass model input: open volume at midnight in the model's zone on
    each of the last `recent_days + 1` dates, for the debtors in `ids`."""
    if RUN not in ids.columns:
        ids = with_runs(ids.select("id"), [as_of])
    return open_volume_recent_runs(t, [as_of], ids, policy).drop(RUN)
