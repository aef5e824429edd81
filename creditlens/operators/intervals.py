"""Interval and as-of operators that Spark has no single primitive for.

`open_balance` answers "what was open at each snapshot?" without pairing every
invoice with every snapshot. Each invoice becomes a +amount event at the first
snapshot where it is open and a -amount event at the first snapshot after it
closes; events are summed per key and snapshot (map-side partial aggregation
collapses hot keys early), running sums are taken per key, and each run is
expanded to the snapshots it covers. Work grows with the number of invoices
plus keys x snapshots, not invoices x snapshots.

`in_force` answers "which value of a change log held on each date?" by giving
each change a validity range that ends the day before the next change and
expanding only the ranges that meet the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.calendar import Grain
from creditlens.functions.columns import col


def open_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    first: Column,
    last: Column,
    amount: Column,
    grain: Grain,
    lo: Column,
    hi: Column,
    keep: DataFrame | None = None,
) -> DataFrame:
    """Open count and open amount per key, as runs of snapshots without change.

    `first` and `last` are the first and last grid dates on which a row is
    open (`last` NULL: still open); `lo` and `hi` bound the calendar and may
    be per-key columns. Snapshots with nothing open are in no run. The
    amount sum skips NULL amounts and is NULL when every open amount is NULL.
    `keep`, if given, restricts keys (a semi-join applied after the events
    are pre-aggregated, so the hot keys never meet a join unaggregated).

    Returns: keys..., run_start, run_end, open_count, open_amount.
    """
    keys = list(keys)
    start = F.greatest(first, lo)
    end = F.least(F.coalesce(last, hi), hi)
    amt = amount.cast("long")
    nn = F.when(amt.isNotNull(), F.lit(1)).otherwise(F.lit(0))
    a0 = F.coalesce(amt, F.lit(0).cast("long"))
    after = grain.next(F.col("_e"))
    events = (
        intervals.select(*[F.col(k) for k in keys], start.alias("_s"), end.alias("_e"),
                         hi.alias("_hi"), nn.alias("_nn"), a0.alias("_a"))
        .where(F.col("_s") <= F.col("_e"))
        .select(
            *keys,
            "_hi",
            F.inline(
                F.array(
                    F.struct(F.col("_s").alias("tick"), F.lit(1).alias("dc"), F.col("_nn").alias("dn"),
                             F.col("_a").alias("da")),
                    F.struct(F.when(after <= F.col("_hi"), after).alias("tick"), F.lit(-1).alias("dc"),
                             (-F.col("_nn")).alias("dn"), (-F.col("_a")).alias("da")),
                )
            ),
        )
        .where(F.col("tick").isNotNull())
    )
    deltas = events.groupBy(*keys, "_hi", "tick").agg(
        F.sum("dc").alias("dc"), F.sum("dn").alias("dn"), F.sum("da").alias("da")
    )
    if keep is not None:
        deltas = deltas.join(keep.select(*keys).distinct(), keys, "left_semi")
    w = Window.partitionBy(*keys).orderBy("tick")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = deltas.select(
        *keys,
        "_hi",
        "tick",
        F.sum("dc").over(run).alias("open_count"),
        F.sum("dn").over(run).alias("_nn"),
        F.sum("da").over(run).alias("_amt"),
        F.lead("tick").over(w).alias("_next"),
    ).where(F.col("open_count") > 0)
    run_end = F.coalesce(grain.prev(F.col("_next")), F.col("_hi"))
    return runs.select(
        *keys,
        F.col("tick").alias("run_start"),
        run_end.alias("run_end"),
        F.col("open_count").cast("long").alias("open_count"),
        F.when(F.col("_nn") > 0, F.col("_amt")).cast("long").alias("open_amount"),
    )


def open_balance(intervals: DataFrame, keys: Sequence[str], first: Column, last: Column, amount: Column, grain: Grain,
                 lo: Column, hi: Column, keep: DataFrame | None = None, date_name: str = "snapshot_date") -> DataFrame:
    """The runs of `open_runs` as one row per snapshot: keys..., snapshot_date,
    open_count, open_amount."""
    runs = open_runs(intervals, keys, first, last, amount, grain, lo, hi, keep)
    return runs.select(*keys, F.explode(grain.sequence(F.col("run_start"), F.col("run_end"))).alias(date_name),
                       "open_count", "open_amount")


#: Days by which runs and windows are cut before they meet.
_BAND_DAYS = 32


def window_peaks(runs: DataFrame, keys: Sequence[str], windows: DataFrame, first: str, last: str, name: str = "peak") -> DataFrame:
    """Adds the highest open amount on any date from `first` to `last` to each row
    of `windows`, given daily runs of the same keys (see `open_runs`).

    Dates in no run count as 0, dates whose amount is NULL don't count, and a window
    without dates, or with NULL amounts only, gets NULL. Neither side is expanded by
    days: both are cut into bands of dates, and only runs and windows of one key
    and band meet, so at most one run per day of it.
    """
    keys = list(keys)

    def band(d):
        return F.floor(F.unix_date(d) / _BAND_DAYS)

    def banded(df, start, end):
        return df.where(F.col(start) <= F.col(end)).withColumn("_band", F.explode(F.sequence(band(start), band(end))))

    wanted = windows.select(*keys, F.col(first).alias("_w_first"), F.col(last).alias("_w_last")).distinct()
    met = banded(runs.select(*keys, "run_start", "run_end", "open_amount"), "run_start", "run_end").join(
        banded(wanted, "_w_first", "_w_last"), [*keys, "_band"])
    start = F.greatest("run_start", "_w_first", F.date_from_unix_date((F.col("_band") * _BAND_DAYS).cast("int")))
    end = F.least("run_end", "_w_last", F.date_from_unix_date((F.col("_band") * _BAND_DAYS + _BAND_DAYS - 1).cast("int")))
    peaks = met.withColumn("_days", F.datediff(end, start) + 1).where("_days > 0").groupBy(*keys, "_w_first", "_w_last").agg(
        F.max("open_amount").alias("_top"), F.sum("_days").alias("_covered"))
    length = F.datediff(last, first) + 1
    peak = F.when(length <= 0, F.lit(None)).when(
        F.coalesce("_covered", F.lit(0)) < length, F.greatest("_top", F.lit(0).cast("long"))).otherwise(F.col("_top"))
    renamed = peaks.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_w_first", "_w_last", "_top", "_covered")
    same = [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(keys)]
    return windows.join(renamed, [*same, F.col(first) == F.col("_w_first"), F.col(last) == F.col("_w_last")], "left").select(
        *windows.columns, peak.cast("long").alias(name))


def in_force(
    changes: DataFrame,
    key: str,
    effective: Column,
    value: str,
    order: Sequence[Column],
    lo: Column,
    hi: Column,
    date_name: str = "snapshot_date",
) -> DataFrame:
    """The value of a change log in force on each date in [lo, hi].

    A change takes effect on its `effective` date. When several changes share
    a key and date, the greatest by `order` wins. A winner holds until the day
    before the key's next effective date. Dates before the first change give
    no row. `lo` and `hi` may be per-row columns (constant per key).

    Returns: key, snapshot_date, value.
    """
    ranked = changes.select(
        F.col(key), effective.alias("_eff"), lo.alias("_lo"), hi.alias("_hi"),
        F.struct(*order, F.col(value).alias("_v")).alias("_ord"),
    )
    per_day = ranked.groupBy(key, "_eff", "_lo", "_hi").agg(F.max("_ord").alias("_ord"))
    w = Window.partitionBy(key).orderBy("_eff")
    ranges = per_day.select(
        key,
        F.col("_ord._v").alias(value),
        F.greatest(F.col("_eff"), F.col("_lo")).alias("_s"),
        F.least(F.coalesce(F.date_sub(F.lead("_eff").over(w), 1), F.col("_hi")), F.col("_hi")).alias("_e"),
    ).where(F.col("_s") <= F.col("_e"))
    return ranges.select(key, F.explode(F.sequence(F.col("_s"), F.col("_e"))).alias(date_name), value)


def dedupe_by(df: DataFrame, key: str = "id", unique: bool = False) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are exact
    copies: a distinct over the projected columns (which include the key).
    Grouping on every column keeps the aggregation hash-based with no
    buffers, where dropDuplicates would sort to keep a `first` of each
    string column. `unique` says the rows are already distinct (a table
    written without repeats), so no shuffle is needed."""
    if key not in df.columns:
        raise ValueError(f"{key} must be among the projected columns")
    return df if unique else df.distinct()


def registrations(brokers: DataFrame) -> DataFrame:
    """Distinct (debtor_id, mc, dot) registration rows with a debtor id."""
    return brokers.where(F.col("debtor_id").isNotNull()).select("debtor_id", "mc", "dot").distinct()


def attach_registrations(df: DataFrame, brokers: DataFrame, id_col: str = "id") -> DataFrame:
    """Left-join each debtor's distinct (mc, dot) registrations; a debtor with
    none keeps one row with NULL mc and dot. Late enrichment: callers
    aggregate per debtor first, so registrations never multiply sums."""
    regs = registrations(brokers).withColumnRenamed("debtor_id", "_rid")
    return df.join(regs, col(id_col) == F.col("_rid"), "left").drop("_rid")
