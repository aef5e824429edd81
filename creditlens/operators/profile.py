"""Debtor profile: typical volume, volatility, client concentration, trends.

All debtors are profiled in one plan: per-debtor anchors, cadences and ranks
are partitioned windows with full tie-breaks, never per-debtor loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import AMOUNT, as_date, dollars, safe_ratio
from creditlens.operators.intervals import dedupe_by
from creditlens.operators.skew import key_counts, split_join

SIX_METRICS = ["open_invoices_in_point", "invoice_approved", "invoice_approved_dollars", "invoice_paid",
               "invoice_paid_dollars", "dtp"]
TREND_METRICS = ["open_invoices_in_point", "invoice_approved_dollars", "invoice_paid_dollars",
                 "invoice_approved", "invoice_paid"]
DEFAULT_COHORTS = (52, 12)


def _unit(gap: F.Column) -> F.Column:
    """Cadence unit from the gap in days between the first two snapshots."""
    return (F.when(gap == 1, F.lit("days")).when(gap == 7, F.lit("weeks"))
            .when((gap >= 28) & (gap <= 31), F.lit("months")))


def _cohort_array(cohorts: Sequence) -> F.Column:
    """Cohorts as (cohort label, periods or NULL for 'all')."""
    return F.array(*[
        F.struct(F.lit(str(c)).alias("cohort"),
                 (F.lit(None).cast("int") if str(c) == "all" else F.lit(int(c))).alias("n"))
        for c in cohorts
    ])


def _cadenced(series: DataFrame) -> DataFrame:
    """Series reduced to one row per (id, snapshot_date), with the id's
    cadence gap and its latest date."""
    per = series.dropDuplicates(["id", "snapshot_date"])
    w = Window.partitionBy("id").orderBy("snapshot_date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per.select(
        "*",
        F.datediff(F.nth_value("snapshot_date", 2).over(whole), F.min("snapshot_date").over(whole)).alias("_gap"),
        F.max("snapshot_date").over(whole).alias("_last"),
        F.min("snapshot_date").over(whole).alias("_first"),
    ).where(_unit(F.col("_gap")).isNotNull())


def _in_cohort(series: DataFrame, cohorts: Sequence) -> DataFrame:
    """Each series row once per cohort window that contains it."""
    c = series.select("*", F.explode(_cohort_array(cohorts)).alias("_c"))
    start = F.when(F.col("_c.n").isNull(), F.col("_first")).otherwise(
        F.date_sub(F.col("_last"), (F.col("_c.n") * F.col("_gap")).cast("int")))
    return c.select("*", F.col("_c.cohort").alias("cohort"), start.alias("start_date")).where(
        F.col("snapshot_date") >= F.col("start_date"))


def cohort_windows(series: DataFrame, cohorts: Sequence = DEFAULT_COHORTS) -> DataFrame:
    """Bounds and row counts of each trailing window (last N periods or all)
    of each id's series, after inferring its cadence."""
    rows = _in_cohort(_cadenced(series), cohorts)
    g = rows.groupBy("id", "cohort", "start_date", "_last", "_gap").agg(F.count("*").alias("rows"))
    return g.select("id", "cohort", "start_date", F.col("_last").alias("end_date"), "rows",
                    _window_label(F.col("rows")).alias("label"))


def _window_label(rows: F.Column) -> F.Column:
    """'all', or 'last <rows> <unit>' for a window of the last N periods."""
    return F.when(F.col("cohort") == "all", F.lit("all")).otherwise(
        F.format_string("last %d %s", rows, _unit(F.col("_gap"))))


def cohort_statistics(series: DataFrame, cohorts: Sequence = DEFAULT_COHORTS,
                      metrics: Sequence[str] = SIX_METRICS) -> DataFrame:
    """Mean and sample standard deviation of each metric over each cohort
    window (NULLs skipped; std 0 with fewer than two values)."""
    rows = _in_cohort(_cadenced(series), cohorts)
    long = rows.select(
        "id", "cohort", "_gap",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in metrics])),
    )
    # Each window row yields one value per metric, so the row count of a
    # (window, metric) group is the window's row count: the label comes
    # from the same aggregation, with no second pass over the series.
    g = long.groupBy("id", "cohort", "_gap", "metric").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("_std"),
        F.count("value").alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return g.select(
        "id", "cohort", _window_label(F.col("_rows")).alias("label"), "metric", "mean",
        F.when(F.col("_n") < 2, F.lit(0.0)).otherwise(F.col("_std")).alias("std"),
    )


def client_shares(invoices: DataFrame, cohorts: Sequence[int] = DEFAULT_COHORTS, cadence_days: int = 7) -> DataFrame:
    """Clients of each debtor ranked by approved dollars in trailing windows
    ending at the debtor's latest approval, with cumulative share."""
    inv = dedupe_by(invoices.where(F.col("approved_date").isNotNull()).select(
        "id", "debtor_id", "client_id", AMOUNT, "approved_date"))
    anchors = inv.groupBy("debtor_id").agg(F.to_date(F.max("approved_date")).alias("_anchor"))
    j = split_join(inv, anchors, "debtor_id", "inner", "id", counts=key_counts(invoices, "debtor_id"))
    d = F.to_date("approved_date")
    arr = F.array(*[F.lit(int(c)) for c in cohorts])
    c = j.select("debtor_id", "client_id", AMOUNT, F.explode(F.filter(
        arr, lambda i: (d >= F.date_sub(F.col("_anchor"), i * cadence_days)) & (d <= F.col("_anchor"))
    )).alias("cohort"))
    per = c.groupBy("debtor_id", "cohort", "client_id").agg(F.sum(AMOUNT).alias("_cents"))
    return ranked_running_sum(per, ["debtor_id", "cohort"], "_cents", "client_id").select(
        "debtor_id", F.col("cohort").cast("int").alias("cohort"), "client_id",
        dollars("_cents").alias("dollars"), F.col("rank").cast("int").alias("rank"),
        (F.lit(100.0) * safe_ratio("_cum", "_total")).alias("cum_share_pct"),
    )


def _value_band(x: F.Column) -> F.Column:
    """A non-decreasing band of a value: eight bands per doubling of its
    magnitude, 0 for zero, mirrored below zero, lowest for NULL."""
    mag = F.floor(F.log2(F.abs(x)) * F.lit(8)).cast("long")
    return (F.when(x.isNull(), F.lit(-(1 << 40)))
            .when(x > 0, mag + 1)
            .when(x < 0, -mag - 1)
            .otherwise(F.lit(0)).cast("long"))


def ranked_running_sum(rows: DataFrame, group: Sequence[str], value: str, tie: str) -> DataFrame:
    """Rows with `rank` (1 = largest `value`, ties by `tie` ascending, NULL
    values last), `_cum`, the running sum of `value` in that order, and
    `_total`, the sum of `value`, per group.

    The ordering is split by value band, so a group holding a large share
    of all rows is spread over many tasks: rank and running sum are taken
    within (group, band) and offset by the count and sum of the higher bands
    of the group, found by a window over one row per (group, band).
    """
    group = list(group)
    banded = rows.withColumn("_band", _value_band(F.col(value)))
    within = Window.partitionBy(*group, "_band").orderBy(F.desc(value), F.asc_nulls_last(tie))
    ranked = banded.select(
        "*",
        F.row_number().over(within).alias("_r"),
        F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cin"),
    )
    bands = banded.groupBy(*group, "_band").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    higher = Window.partitionBy(*group).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bands.select(
        *group, "_band",
        F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_off_n"),
        F.sum("_s").over(higher).alias("_off_s"),
        F.sum("_s").over(Window.partitionBy(*group)).alias("_total"),
    )
    j = ranked.join(offsets, [*group, "_band"])
    off_s, cin = F.col("_off_s"), F.col("_cin")
    cum = F.when(off_s.isNull() & cin.isNull(), F.lit(None)).otherwise(
        F.coalesce(off_s, F.lit(0)) + F.coalesce(cin, F.lit(0)))
    return j.select(*rows.columns, (F.col("_off_n") + F.col("_r")).alias("rank"), cum.alias("_cum"), "_total")


def client_concentration(shares: DataFrame, unit: str = "weeks") -> DataFrame:
    """Client count, top-3 share, clients needed for 25/50/75% and dollars
    per client, per debtor and cohort."""
    r, cum = F.col("rank"), F.col("cum_share_pct")

    def first_rank(p):
        return F.min(F.when(cum >= F.lit(float(p)), r)).cast("int")

    g = shares.groupBy("debtor_id", "cohort").agg(
        F.count("*").alias("client_count"),
        F.max_by(cum, F.when(r <= 3, r)).alias("top3_share_pct"),
        first_rank(25).alias("clients_for_25"),
        first_rank(50).alias("clients_for_50"),
        first_rank(75).alias("clients_for_75"),
        F.sum("dollars").alias("_dollars"),
    )
    return g.select(
        "debtor_id", "cohort", F.format_string(f"last %d {unit}", F.col("cohort")).alias("label"),
        "client_count", "top3_share_pct", "clients_for_25", "clients_for_50", "clients_for_75",
        safe_ratio("_dollars", "client_count").alias("dollars_per_client"),
    )


def debtor_info(invoices: DataFrame, as_of) -> DataFrame:
    """Display name, years in business and lifetime approved dollars and
    count, per debtor with approved invoices."""
    inv = dedupe_by(invoices.where(F.col("approved_date").isNotNull()).select(
        "id", "debtor_id", "debtor_selected_name", AMOUNT, "created_at"))
    g = inv.groupBy("debtor_id").agg(
        F.min_by("debtor_selected_name", F.struct("created_at", "id")).alias("name"),
        F.min("created_at").alias("_first"),
        F.sum(AMOUNT).alias("_cents"),
        F.count("id").alias("approved_count"),
    )
    return g.select(
        "debtor_id", "name",
        (F.datediff(as_date(as_of), F.to_date("_first")).cast("double") / F.lit(365.0)).alias("years_in_business"),
        dollars("_cents").alias("approved_dollars"), "approved_count",
    )


def latest_rows(df: DataFrame, keys: Sequence[str], count: int, order: str = "snapshot_date") -> DataFrame:
    """The `count` rows with the latest `order` per key (0 keeps all)."""
    if count == 0:
        return df
    w = Window.partitionBy(*keys).orderBy(F.desc(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= count).drop("_rn")


def payment_trend(dense: DataFrame, count: int = 5, metrics: Sequence[str] = TREND_METRICS) -> DataFrame:
    """The last `count` closed periods (0: all) plus the partial period, of
    five payment measures, in long form."""
    keys = ["id", "mc", "dot"]
    closed = latest_rows(dense.where(~F.col("is_partial")), keys, count)
    rows = closed.unionByName(dense.where(F.col("is_partial")))
    return rows.select(
        *keys, "snapshot_date", "is_partial",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in metrics])),
    )


def dtp_trend(series: DataFrame, count: int = 5) -> DataFrame:
    """The latest `count` days-to-pay values per registration (0: all)."""
    keys = ["id", "mc", "dot"]
    return latest_rows(series.select(*keys, "snapshot_date", "dtp"), keys, count)


def profile_report(series: DataFrame, invoices: DataFrame, as_of,
                   cohorts: Sequence[int] = DEFAULT_COHORTS) -> DataFrame:
    """One wide row per debtor: cohort statistics pivoted to
    `<metric>_<cohort>_mean|std`, lifetime facts, and client concentration
    pivoted to `<measure>_<cohort>`. Pivot values are explicit, so the schema
    is stable whatever the data."""
    stats = cohort_statistics(series, cohorts)
    keys = [f"{m}_{c}" for m in SIX_METRICS for c in cohorts]
    s = stats.select("id", F.concat_ws("_", "metric", "cohort").alias("_k"), "mean", "std")
    wide_stats = s.groupBy("id").pivot("_k", keys).agg(F.first("mean").alias("mean"), F.first("std").alias("std"))
    info = debtor_info(invoices, as_of).withColumnRenamed("debtor_id", "id")
    conc = client_concentration(client_shares(invoices, cohorts))
    measures = ["client_count", "top3_share_pct", "clients_for_25", "clients_for_50", "clients_for_75",
                "dollars_per_client"]
    wide_conc = conc.groupBy(F.col("debtor_id").alias("id")).pivot("cohort", [int(c) for c in cohorts]).agg(
        *[F.first(m).alias(m) for m in measures])
    return info.join(wide_stats, "id", "full").join(wide_conc, "id", "full")


def trend_report(series: DataFrame, dense: DataFrame, cohorts: Sequence[int] = DEFAULT_COHORTS,
                 count: int = 5) -> DataFrame:
    """Per debtor and payment measure: cohort means and deviations (DTP
    excluded) beside the values of the last `count` periods (0: all), oldest first as
    `t-<k>` columns and `t0` for the latest closed period."""
    stats = cohort_statistics(series, cohorts, metrics=TREND_METRICS)
    wide_stats = stats.select("id", "metric", F.col("cohort").alias("_c"), "mean", "std").groupBy(
        "id", "metric").pivot("_c", [str(c) for c in cohorts]).agg(F.first("mean").alias("mean"),
                                                                  F.first("std").alias("std"))
    trend = payment_trend(dense, count).where(~F.col("is_partial"))
    per = trend.groupBy("id", "metric", "snapshot_date").agg(F.first("value").alias("value"))
    w = Window.partitionBy("id", "metric").orderBy(F.desc("snapshot_date"))
    lagged = per.select("id", "metric", "value",
                        F.concat(F.lit("t"), F.when(F.row_number().over(w) == 1, F.lit("0")).otherwise(
                            F.concat(F.lit("-"), (F.row_number().over(w) - 1).cast("string")))).alias("_t"))
    # With 0, as many columns as the calendar has closed periods.
    periods = count or dense.where(~F.col("is_partial")).agg(F.countDistinct("snapshot_date")).first()[0]
    labels = ["t0"] + [f"t-{k}" for k in range(1, periods)]
    wide_trend = lagged.groupBy("id", "metric").pivot("_t", list(reversed(labels))).agg(F.first("value"))
    return wide_stats.join(wide_trend, ["id", "metric"], "full")
