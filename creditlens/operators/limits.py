"""Limit model and audit: what each debtor's credit limit should be, and
whether a proposed change was applied.

The model, per active debtor:
1. New debtors (onboarded, or first invoice approved, within a year) with at
   most a small paid volume keep a fixed corrected limit.
2. Others get a statistical limit from a year of Monday balances: mean +
   1.5 std when the coefficient of variation is below 1, else median + 1.5 IQR,
   floored at $10,000.
3. Debtors whose stored volume is strictly over it are refitted on the last
   31 daily balances; if still over, the refit is raised by 20%.
4. The final limit is rounded up to $1,000 (or to the stored volume when that
   is higher).

Statistics are computed per debtor registration: each has its debtor's whole
series (at most a year of Mondays, or 31 days, so exact percentiles stay cheap),
so extra registry rows never change a number.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.config import DEFAULT_HORIZONS, DEFAULT_POLICY, LimitPolicy
from creditlens.functions.calendar import mondays_before, to_date
from creditlens.functions.columns import (
    AMOUNT,
    as_date,
    at_least,
    ceil_to,
    dollars,
    midnight,
    safe_ratio,
    whole_dollars,
)
from creditlens.operators import exposure as ex
from creditlens.operators.intervals import dedupe_by, window_peaks
from creditlens.sources.reports import new_run_dir
from creditlens.sources.tables import Tables

RUN = ex.RUN
KEY = [RUN, "id", "mc", "dot"]
ATTRS = ["name", "rating", "current_approved_total", "debtor_limit"]


def _since(r: Column, days: int) -> Column:
    """Midnight `days` days before run date `r`."""
    return midnight(F.date_sub(r, days))


def recently_onboarded(t: Tables, as_of, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per run: active debtors created within the last `new_debtor_days` days."""
    deb = ex.active_debtors(t.debtors).select("id", "created_at")
    return ex.with_runs(deb, ex.run_dates(as_of), lambda r: F.col("created_at") >= _since(r, policy.new_debtor_days)
                        ).select(RUN, "id", "created_at")


def recent_first_invoice(t: Tables, as_of, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per run: debtors whose first-ever approval falls within the last year."""
    first = t.invoices.where(F.col("approved_date").isNotNull()).groupBy("debtor_id").agg(
        F.min("approved_date").alias("first_approved_date")
    )
    return ex.with_runs(
        first, ex.run_dates(as_of), lambda r: F.col("first_approved_date") >= _since(r, policy.new_debtor_days)
    ).select(RUN, "debtor_id", "first_approved_date")


def paid_volume(t: Tables, as_of, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per run: count and cents of paid invoices created within the last year."""
    runs = ex.run_dates(as_of)
    earliest = midnight(as_date(min(runs) - _dt.timedelta(days=policy.new_debtor_days)))
    inv = dedupe_by(
        t.invoices.where((F.col("created_at") >= earliest) & F.col("paid_date").isNotNull()).select(
            "id", "debtor_id", AMOUNT, "created_at")
    )
    inv = ex.with_runs(inv, runs, lambda r: F.col("created_at") >= _since(r, policy.new_debtor_days))
    return inv.groupBy(RUN, "debtor_id").agg(
        F.count("id").alias("invoice_count"), F.sum(AMOUNT).cast("long").alias("invoice_amount")
    )


def correction_flags(t: Tables, as_of, weekly: DataFrame, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per run and debtor in the weekly model input: 1 when new (recently
    onboarded or first invoice recent) with at most the threshold paid."""
    on = [RUN, "id"]
    ids = weekly.select(*on).distinct()
    new1 = recently_onboarded(t, as_of, policy).select(*on, F.lit(True).alias("_n1"))
    new2 = recent_first_invoice(t, as_of, policy).select(RUN, F.col("debtor_id").alias("id"), F.lit(True).alias("_n2"))
    paid = paid_volume(t, as_of, policy).withColumnRenamed("debtor_id", "id")
    j = ids.join(new1, on, "left").join(new2, on, "left").join(paid, on, "left")
    amount = F.coalesce("invoice_amount", F.lit(0).cast("long"))
    is_new = F.coalesce("_n1", F.lit(False)) | F.coalesce("_n2", F.lit(False))
    return j.select(
        *on,
        F.coalesce("invoice_count", F.lit(0).cast("long")).alias("invoice_count"),
        amount.alias("invoice_amount"),
        F.when(is_new & (amount <= F.lit(policy.new_debtor_paid_cents)), 1).otherwise(0).cast("int").alias(
            "correction_flag"),
    )


def volume_statistics(series: DataFrame, on: Sequence[str] = (RUN, "id")) -> DataFrame:
    """Mean, sample std (NULL for one value), interpolated median and IQR and
    coefficient of variation of approved_amount, per run and debtor id, or per
    group of the columns `on`. A group has one row per date: registrations repeat
    the balances of their debtor, so they are groups of their own."""
    stats = series.groupBy(*on).agg(
        F.avg("approved_amount").alias("mean"),
        F.stddev_samp("approved_amount").alias("std_dev"),
        F.percentile("approved_amount", [0.25, 0.5, 0.75]).alias("_q"),
    )
    std = F.when(F.isnan("std_dev"), F.lit(None)).otherwise(F.col("std_dev"))
    return stats.select(
        *on, "mean", std.alias("std_dev"),
        F.col("_q")[1].alias("median"),
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
    ).withColumn("cv", safe_ratio("std_dev", F.when(F.col("mean") != 0, F.col("mean"))))


def statistical_limit(stats: DataFrame, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """broker_limit by the CV rule, adjusted_broker_limit floored, exhausted
    when the stored volume is strictly over it."""
    k = F.lit(policy.spread_multiplier)
    limit = F.when(F.col("cv") < F.lit(policy.cv_threshold), F.col("mean") + k * F.col("std_dev")).otherwise(
        F.col("median") + k * F.col("iqr"))
    out = stats.withColumn("broker_limit", limit).withColumn(
        "adjusted_broker_limit", at_least("broker_limit", policy.floor_dollars))
    return out.withColumn(
        "exhausted",
        F.when(F.coalesce(F.col("current_approved_total") > F.col("adjusted_broker_limit"), F.lit(False)), 1)
        .otherwise(0).cast("int"),
    )


def _attrs(series: DataFrame) -> DataFrame:
    return series.select(*KEY, *ATTRS).distinct()


#: The percentiles of a series need all of its values: up to 1 kB of memory a row.
WEEKS_PER_TASK = 250_000


def weekly_volume_statistics(t: Tables, as_of, weekly: DataFrame, flags: DataFrame) -> DataFrame:
    """Statistics of each uncorrected debtor registration's weekly series."""
    uncorrected = flags.where(F.col("correction_flag") == 0).select(RUN, "id")
    if len(ex.run_dates(as_of)) > 1:
        parts = ex._run_parts(weekly, rows_per_task=WEEKS_PER_TASK)
        # Both sides, or Spark would gather the series in as few tasks as the other side has.
        weekly, uncorrected = (x.repartition(parts, RUN, "id") for x in (weekly, uncorrected))
    # Not a semi-join, which Spark would move below the split.
    series = weekly.join(uncorrected.distinct(), [RUN, "id"])
    return volume_statistics(series, [*KEY, *ATTRS])


def first_pass_limits(wstats: DataFrame, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    out = statistical_limit(wstats, policy)
    return out.select(*KEY, "name", "rating", "current_approved_total", "debtor_limit",
                      "broker_limit", "adjusted_broker_limit", "exhausted")


def second_pass_limits(t: Tables, as_of, first_pass: DataFrame, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Refit on the last daily balances for debtors over their first-pass
    limit; a debtor with nothing open on those ticks has no row."""
    over = first_pass.where(F.col("current_approved_total") > F.col("adjusted_broker_limit")).select(RUN, "id")
    recent = ex.open_volume_recent_runs(t, ex.run_dates(as_of), over, policy)
    limits = statistical_limit(volume_statistics(recent, [*KEY, *ATTRS]), policy)
    return limits.select(*KEY, "name", "rating", "current_approved_total", "debtor_limit",
                         "mean", "std_dev", "median", "iqr", "cv", "adjusted_broker_limit", "exhausted")


def uplifted_limits(second_pass: DataFrame, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Raise the refit limit by the uplift factor where still exceeded."""
    over = F.coalesce(F.col("current_approved_total") > F.col("adjusted_broker_limit"), F.lit(False))
    return second_pass.select(
        *KEY, "current_approved_total",
        F.when(over, F.col("adjusted_broker_limit") * F.lit(policy.uplift_factor))
        .otherwise(F.col("adjusted_broker_limit")).alias("adjusted_broker_limit"),
        F.when(over, 1).otherwise(0).cast("int").alias("uplifted"),
    )


def consolidated_limits(weekly: DataFrame, flags: DataFrame, first_pass: DataFrame, uplifted: DataFrame) -> DataFrame:
    """One modelled limit per run and (id, mc, dot): settled first-pass
    limits, uplifted refits, and new debtors at their current whole-dollar
    limit."""
    attrs = _attrs(weekly)
    settled = first_pass.where(F.col("exhausted") == 0).select(*KEY, "adjusted_broker_limit",
                                                                F.lit(0).alias("correction_flag"))
    refit = uplifted.select(*KEY, "adjusted_broker_limit", F.lit(0).alias("correction_flag"))
    corrected_ids = flags.where(F.col("correction_flag") == 1).select(RUN, "id")
    corrected = attrs.join(corrected_ids, [RUN, "id"], "left_semi").select(
        *KEY, whole_dollars("debtor_limit").cast("double").alias("adjusted_broker_limit"),
        F.lit(1).alias("correction_flag"))
    limits = settled.unionByName(refit).unionByName(corrected).select(
        F.col(RUN).alias("_r"), F.col("id").alias("_i"), F.col("mc").alias("_m"), F.col("dot").alias("_d"),
        F.col("adjusted_broker_limit").cast("double").alias("_abl"),
        F.col("correction_flag").cast("int").alias("_cf"))
    keys = [attrs[RUN] == limits["_r"], attrs["id"] == limits["_i"],
            attrs["mc"].eqNullSafe(limits["_m"]), attrs["dot"].eqNullSafe(limits["_d"])]
    return attrs.join(limits, keys).select(
        RUN, "id", "name", "mc", "dot", "rating", "current_approved_total",
        F.col("_abl").alias("adjusted_broker_limit"), "debtor_limit", F.col("_cf").alias("correction_flag"))


def final_limits(consolidated: DataFrame, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Final whole-dollar recommendation, unnatural flag and change flag."""
    unnatural = F.coalesce(F.col("current_approved_total") > F.col("adjusted_broker_limit"), F.lit(False))
    final = (
        F.when(F.col("correction_flag") == 1, F.lit(policy.corrected_limit_dollars).cast("long"))
        .when(unnatural, ceil_to("current_approved_total", policy.rounding_dollars))
        .otherwise(ceil_to("adjusted_broker_limit", policy.rounding_dollars))
    )
    out = consolidated.withColumn("unnatural_flag", unnatural).withColumn("adjusted_broker_limit_2", final)
    return out.withColumn(
        "change",
        F.coalesce(F.col("adjusted_broker_limit_2").cast("double") == dollars("debtor_limit"), F.lit(False)),
    )


def recommend_limits(t: Tables, as_of, policy: LimitPolicy = DEFAULT_POLICY, materialize: bool = True) -> DataFrame:
    """The whole limit model for every active debtor, at `as_of` or at each
    date of a sequence of run dates (column run_date tells the runs apart).

    All runs share each invoice scan and each shuffle: run_date is one more
    grouping and join key. The weekly series (runs x debtors x 52 rows), the
    correction flags and the first pass (one row per run and registration)
    feed several later steps. With `materialize`, each is computed once and checkpointed to the
    shared checkpoint folder, which cuts the lineage (a lost executor
    recomputes from the checkpoint, not from the invoice scan) and keeps the
    later plans small. Both passes over open volume read one stored table of open
    intervals, so invoices are de-duplicated for them once.
    """
    if materialize and t.open_intervals is None:
        path = f"{new_run_dir(t.debtors.sparkSession, 'open_intervals')}/intervals"
        t = ex.store_open_intervals(t, path, policy, since=ex.first_model_day(as_of, policy))
    weekly = ex.open_volume_weekly_runs(t, ex.run_dates(as_of), policy)
    if materialize:
        weekly = weekly.checkpoint()
    flags = correction_flags(t, as_of, weekly, policy)
    if materialize:
        # Used by the first pass and by the consolidation: computed once
        # (two invoice aggregations) instead of twice.
        flags = flags.checkpoint()
    fp = first_pass_limits(weekly_volume_statistics(t, as_of, weekly, flags), policy)
    if materialize:
        fp = fp.checkpoint()
    up = uplifted_limits(second_pass_limits(t, as_of, fp, policy), policy)
    return final_limits(consolidated_limits(weekly, flags, fp, up), policy)


def limit_change_set(recommended: DataFrame) -> DataFrame:
    """(id, broker_limit) for debtors whose recommended limit differs from
    the live one."""
    return recommended.where(~F.col("change")).groupBy("id").agg(
        F.max("adjusted_broker_limit_2").alias("broker_limit"))


def audit_limits(proposals: DataFrame, debtors: DataFrame) -> DataFrame:
    """For each proposed change in a saved run whose debtor still exists:
    whether the proposal is now the live whole-dollar limit."""
    live = debtors.select("id", whole_dollars("debtor_limit").alias("debtor_limit"))
    changes = proposals.where(F.col("change") == F.lit(False)).select("id", "adjusted_broker_limit_2")
    return changes.join(live, "id").select(
        "id", "debtor_limit", "adjusted_broker_limit_2",
        F.coalesce(F.col("adjusted_broker_limit_2") == F.col("debtor_limit"), F.lit(False)).alias("limit_audit"),
    )


def pending_changes(proposals: DataFrame, debtors: DataFrame, applied_at: _dt.datetime) -> DataFrame:
    """The proposed changes of a saved run that aren't the live limit yet, in cents:
    (id, previous_limit, new_limit, applied_at). A debtor proposed twice gets the
    larger limit."""
    wanted = audit_limits(proposals, debtors).where(~F.col("limit_audit")).groupBy("id").agg(
        (F.max("adjusted_broker_limit_2") * 100).alias("new_limit"))
    return debtors.join(wanted, "id").select(
        "id", F.col("debtor_limit").alias("previous_limit"), "new_limit", F.lit(applied_at).cast("timestamp_ntz").alias("applied_at"))


def audit_summary(audit: DataFrame) -> DataFrame:
    """Applied and unapplied counts of an audit."""
    return audit.groupBy("limit_audit").agg(F.count("*").alias("count"))


def limit_backtest(t: Tables, as_of, weeks: int = 13, policy: LimitPolicy = DEFAULT_POLICY) -> DataFrame:
    """The model replayed at each of the last `weeks` Mondays on or before
    as_of, as one run-keyed model: every invoice scan and shuffle is shared
    by all replays instead of being repeated per replay."""
    rec = recommend_limits(t, mondays_before(as_of, weeks), policy)
    return rec.select(*KEY, "adjusted_broker_limit_2", "unnatural_flag", "correction_flag")


def limit_backtest_outcomes(t: Tables, as_of, backtest: DataFrame, days: int = 30) -> DataFrame:
    """One row per replayed run of `backtest`: how many of its debtors had an open
    volume at or over the recommended limit within `days` days, and how many at or
    over the limit then in force.

    A debtor reaches a limit when its highest balance of those days does, so no
    balance is compared day by day. Days after `as_of` don't count. All runs share
    one pass over the invoices.
    """
    a = as_date(as_of)
    runs = sorted(mondays_before(as_of, 13))
    ids = backtest.groupBy(RUN, F.col("id").alias("debtor_id")).agg(F.max("adjusted_broker_limit_2").alias("_recommended"))
    live = ex.limit_history_trailing(t, as_of).where(F.col("snapshot_date").isin(runs)).select(
        F.col("snapshot_date").alias(RUN), F.col("original_id").alias("debtor_id"), F.col("debtor_limit").alias("_live"))
    windows = ids.join(live, [RUN, "debtor_id"], "left").withColumns(
        {"_first": F.date_add(RUN, 1), "_last": F.least(F.date_add(RUN, days), a)})
    balances = ex.daily_open_runs(t.invoices, runs[0], to_date(as_of), unique=t.unique_invoices)
    peak = dollars("_peak")
    counts = window_peaks(balances, ["debtor_id"], windows, "_first", "_last", "_peak").groupBy(RUN).agg(
        F.count(F.lit(1)).alias("debtors"), F.count(F.when(peak >= F.col("_recommended"), 1)).alias("over_recommended"),
        F.count(F.when(peak >= F.col("_live"), 1)).alias("over_live"),
        F.sum(F.col("_recommended").cast("double")).alias("recommended_total"), F.sum("_live").alias("live_total"))
    dates = t.debtors.sparkSession.createDataFrame([(r, min(days, (to_date(as_of) - r).days)) for r in runs], f"{RUN} date, days int")
    return dates.join(counts, RUN, "left").na.fill(0).select(
        RUN, "days", "debtors", "over_recommended", "over_live", "recommended_total", "live_total")


def limit_headroom(t: Tables, as_of, recommended: DataFrame,
                   days: int = DEFAULT_HORIZONS.trailing_days) -> DataFrame:
    """Live limit, recommended limit and trailing peak balance per debtor."""
    rec = recommended.groupBy("id").agg(
        F.max("adjusted_broker_limit_2").alias("recommended"), F.max("debtor_limit").alias("_lim"))
    peak = ex.open_volume_trailing(t, as_of, days).groupBy(F.col("id").alias("_pid")).agg(
        F.max("approved_amount").alias("peak_open_l90"))
    j = rec.join(peak, rec.id == peak._pid, "left")
    live = dollars("_lim")
    return j.select(
        "id", live.alias("live_limit"), "recommended", "peak_open_l90",
        (live - F.col("peak_open_l90")).alias("headroom"),
        (F.col("recommended").cast("double") - live).alias("recommended_vs_live"),
    )
