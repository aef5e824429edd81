"""Period metrics: what was approved, paid and open per debtor and period.

One implementation serves every grain. For a snapshot s and period length n,
an event at instant ts belongs to s when s - n days < ts <= s (a date means
its midnight). Instead of pairing each invoice with every snapshot, each
approval and payment computes the snapshot(s) it belongs to directly from the
calendar arithmetic (one, or two where 30-day windows overlap after February,
or none in a gap), so flows are a single grouped aggregation. Open dollars at
each snapshot come from the interval sweep in `operators.intervals`.

Measures (all per active debtor registration and snapshot):
  invoice_approved, invoice_approved_dollars  distinct invoices / dollars approved in period
  invoice_paid, invoice_paid_dollars          likewise for payments
  dtp                                         mean whole days approval->payment of those paid
  open_invoices_till_date                     approved in period and still unpaid now
  open_invoices_in_point                      whole dollars open at s (truncated per invoice)
  no_of_clients                               distinct clients with an approval in period
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.config import DEFAULT_HORIZONS, Horizons
from creditlens.functions.calendar import (
    DAY,
    Spine,
    daily_spine,
    monthly_spine,
    snapshots_of_event,
    to_date,
    weekly_spine,
)
from creditlens.functions.columns import AMOUNT, as_date, dollars, int_div, midnight, whole_days
from creditlens.operators import exposure as ex
from creditlens.operators.intervals import attach_registrations, dedupe_by, open_balance
from creditlens.sources.tables import Tables

MEASURES = [
    "invoice_approved", "invoice_approved_dollars", "invoice_paid", "invoice_paid_dollars", "dtp",
    "open_invoices_till_date", "open_invoices_in_point", "no_of_clients",
]
OUTPUT = ["snapshot_date", "id", "name", "rating", "current_approved_total", "debtor_limit", "mc", "dot",
          "longevity_in_days", *MEASURES, "avg_ageing"]


@dataclass(frozen=True)
class PeriodSpec:
    """A grain of the period report."""

    spine: Spine
    period_days: int
    cutoff_days: int | None  # invoices approved or paid since as_of - cutoff; None: any age
    keep_idle: bool  # keep rows with no approval and no payment
    candidates: int = 1  # snapshots an event can belong to


def period_spec(grain: str, as_of, h: Horizons = DEFAULT_HORIZONS) -> PeriodSpec:
    a = to_date(as_of)
    if grain == "daily":
        return PeriodSpec(daily_spine(a, h.daily_snapshots), 1, h.daily_cutoff, False)
    if grain == "weekly":
        return PeriodSpec(weekly_spine(a), 7, h.weekly_cutoff, False)
    if grain == "monthly":
        return PeriodSpec(monthly_spine(a, h.monthly_months), h.monthly_period, h.monthly_cutoff, False, 2)
    if grain == "week_to_date":
        return PeriodSpec(Spine(DAY, a, a), a.isoweekday(), h.week_to_date_cutoff, True)
    if grain == "month_to_date":
        return PeriodSpec(Spine(DAY, a, a), a.day, None, False)
    raise ValueError(f"unknown grain {grain!r}")


def unpaid_ageing(invoices: DataFrame, as_of, unique: bool = False) -> DataFrame:
    """Mean whole-day age at as_of midnight of each debtor's approved, unpaid
    invoices (negative for approvals after that midnight)."""
    inv = dedupe_by(
        invoices.where(F.col("approved_date").isNotNull() & F.col("paid_date").isNull()).select(
            "id", "debtor_id", "approved_date"),
        unique=unique,
    )
    age = whole_days("approved_date", midnight(as_date(as_of)))
    return inv.groupBy("debtor_id").agg(F.avg(age.cast("double")).alias("avg_ageing"))


def _flows(inv: DataFrame, spine: Spine, period_days: int, candidates: int) -> DataFrame:
    """Per (debtor_id, snapshot_date): approval and payment measures."""
    appr = F.transform(snapshots_of_event("approved_date", spine, period_days, candidates),
                       lambda s: F.struct(s.alias("s"), F.lit(True).alias("is_appr")))
    paid = F.transform(snapshots_of_event("paid_date", spine, period_days, candidates),
                       lambda s: F.struct(s.alias("s"), F.lit(False).alias("is_appr")))
    ev = inv.select(
        "id", "debtor_id", "client_id", AMOUNT, "paid_date",
        whole_days("approved_date", "paid_date").alias("_dtp"),
        F.explode(F.concat(appr, paid)).alias("_e"),
    )
    a = F.col("_e.is_appr")
    p = ~F.col("_e.is_appr")
    return ev.groupBy("debtor_id", F.col("_e.s").alias("snapshot_date")).agg(
        F.count(F.when(a, F.col("id"))).alias("invoice_approved"),
        F.sum(F.when(a, F.col(AMOUNT))).alias("_appr_cents"),
        F.count(F.when(p, F.col("id"))).alias("invoice_paid"),
        F.sum(F.when(p, F.col(AMOUNT))).alias("_paid_cents"),
        F.avg(F.when(p, F.col("_dtp").cast("double"))).alias("dtp"),
        F.count(F.when(a & F.col("paid_date").isNull(), F.col("id"))).alias("open_invoices_till_date"),
        F.countDistinct(F.when(a, F.col("client_id"))).alias("no_of_clients"),
    )


def period_measures(invoices: DataFrame, as_of, spec: PeriodSpec, unique: bool = False) -> DataFrame:
    """The eight measures per debtor_id and snapshot (no debtor attributes)."""
    a = to_date(as_of)
    inv = invoices.select("id", "debtor_id", "client_id", AMOUNT, "approved_date", "paid_date")
    if spec.cutoff_days is not None:
        since = midnight(as_date(a - _dt.timedelta(days=spec.cutoff_days)))
        inv = inv.where((F.col("approved_date") >= since) | (F.col("paid_date") >= since))
    inv = dedupe_by(inv, unique=unique)
    flows = _flows(inv, spec.spine, spec.period_days, spec.candidates)
    g = spec.spine.grain
    first = g.ceil(F.date_add(F.to_date("approved_date"), 1))
    last = g.floor(F.to_date("paid_date"))
    opened = open_balance(
        inv.where(F.col("approved_date").isNotNull()).withColumn("_whole", int_div(AMOUNT, 100)),
        ["debtor_id"], first, last, F.col("_whole"), g, spec.spine.lo, spec.spine.hi,
    ).select("debtor_id", "snapshot_date", F.col("open_amount").alias("_open"))
    if spec.keep_idle:
        base = inv.select("debtor_id").distinct().select("debtor_id", spec.spine.lo.alias("snapshot_date"))
        flows = base.join(flows, ["debtor_id", "snapshot_date"], "left")
    else:
        flows = flows.where((F.col("invoice_approved") > 0) | (F.col("invoice_paid") > 0))
    j = flows.join(opened, ["debtor_id", "snapshot_date"], "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "debtor_id", "snapshot_date",
        F.coalesce("invoice_approved", zero).alias("invoice_approved"),
        F.coalesce(dollars("_appr_cents"), F.lit(0.0)).alias("invoice_approved_dollars"),
        F.coalesce("invoice_paid", zero).alias("invoice_paid"),
        F.coalesce(dollars("_paid_cents"), F.lit(0.0)).alias("invoice_paid_dollars"),
        "dtp",
        F.coalesce("open_invoices_till_date", zero).alias("open_invoices_till_date"),
        F.coalesce("_open", zero).alias("open_invoices_in_point"),
        F.coalesce("no_of_clients", zero).alias("no_of_clients"),
    )


def period_metrics(t: Tables, as_of, grain: str, h: Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """The period report of one grain: measures per active debtor
    registration and snapshot, with debtor attributes, longevity and the
    mean age of unpaid invoices. Money attributes stay in cents."""
    spec = period_spec(grain, as_of, h)
    m = period_measures(t.invoices, as_of, spec, unique=t.unique_invoices)
    deb = ex.active_debtors(t.debtors).select(
        "id", "name", "rating", F.col("approved_total").alias("current_approved_total"), "debtor_limit",
        whole_days("created_at", midnight(as_date(as_of))).alias("longevity_in_days"),
    )
    j = m.join(deb, m.debtor_id == deb.id).drop("debtor_id")
    age = unpaid_ageing(t.invoices, as_of, unique=t.unique_invoices).withColumnRenamed("debtor_id", "_gid")
    j = j.join(age, j.id == age._gid, "left").drop("_gid")
    return attach_registrations(j, t.brokers).select(*OUTPUT)


def range_metrics(t: Tables, start, end, step_days: int) -> DataFrame:
    """The measures on calendar dates for snapshots start, start+step, ...
    <= end: per debtor_id of any status (NULL keys are a group), no cutoff
    and no idle filter. Dates compare as calendar dates, dtp is the mean
    date difference, and open dollars are not truncated per invoice."""
    s0, e0 = to_date(start), to_date(end)
    n = int(step_days)
    count = (e0 - s0).days // n + 1 if e0 >= s0 else 0
    inv = dedupe_by(t.invoices.select("id", "debtor_id", "client_id", AMOUNT, "created_at", "approved_date", "paid_date"))
    inv = inv.select(
        "id", "debtor_id", "client_id", AMOUNT,
        F.to_date("approved_date").alias("ad"), F.to_date("paid_date").alias("pd"),
    )

    def bucket(d):
        # first snapshot on or after date d, if within (s - n, s]
        k = F.ceil(F.datediff(d, as_date(s0)) / F.lit(float(n))).cast("int")
        s = F.date_add(as_date(s0), k * n)
        return F.when((k >= 0) & (k < count) & d.isNotNull(), s)

    appr_s = bucket(F.col("ad"))
    paid_s = bucket(F.col("pd"))
    ev = inv.select(
        "id", "debtor_id", "client_id", AMOUNT, "pd",
        F.datediff("pd", "ad").alias("_dtp"),
        F.explode(F.array(
            F.struct(appr_s.alias("s"), F.lit(True).alias("is_appr")),
            F.struct(paid_s.alias("s"), F.lit(False).alias("is_appr")),
        )).alias("_e"),
    ).where(F.col("_e.s").isNotNull())
    a, p = F.col("_e.is_appr"), ~F.col("_e.is_appr")
    flows = ev.groupBy("debtor_id", F.col("_e.s").alias("snapshot_date")).agg(
        F.count(F.when(a, F.col("id"))).alias("invoice_approved"),
        F.sum(F.when(a, F.col(AMOUNT))).alias("_ac"),
        F.count(F.when(p, F.col("id"))).alias("invoice_paid"),
        F.sum(F.when(p, F.col(AMOUNT))).alias("_pc"),
        F.avg(F.when(p, F.col("_dtp").cast("double"))).alias("dtp"),
        F.count(F.when(a & F.col("pd").isNull(), F.col("id"))).alias("open_invoices_till_date"),
        F.countDistinct(F.when(a, F.col("client_id"))).alias("no_of_clients"),
    )
    # open at s on calendar dates: approved date < s <= paid date (or unpaid)
    first = F.date_add(F.col("ad"), 1)
    k1 = F.ceil(F.datediff(first, as_date(s0)) / F.lit(float(n))).cast("int")
    k2 = F.floor(F.datediff(F.col("pd"), as_date(s0)) / F.lit(float(n))).cast("int")
    steps = inv.where(F.col("ad").isNotNull()).select(
        "debtor_id", AMOUNT, F.greatest(k1, F.lit(0)).alias("k1"),
        F.least(F.coalesce(k2, F.lit(count - 1)), F.lit(count - 1)).alias("k2"),
    )
    opened = _step_balance(steps, n, s0, count)
    debtors = inv.select("debtor_id").distinct()
    # Every debtor on every snapshot: the calendar is generated on each
    # debtor row (`count` dates, fixed by the parameters), not joined.
    steps_of = F.sequence(F.lit(0), F.lit(count - 1)) if count > 0 else F.array().cast("array<int>")
    grid = debtors.select("debtor_id", F.explode(steps_of).alias("_k")).select(
        "debtor_id", F.date_add(as_date(s0), (F.col("_k") * n).cast("int")).alias("snapshot_date"))
    keys = [grid.debtor_id.eqNullSafe(flows.debtor_id), grid.snapshot_date == flows.snapshot_date]
    j = grid.join(flows, keys, "left").select(grid.debtor_id, grid.snapshot_date, *[flows[c] for c in (
        "invoice_approved", "_ac", "invoice_paid", "_pc", "dtp", "open_invoices_till_date", "no_of_clients")])
    keys2 = [j.debtor_id.eqNullSafe(opened.debtor_id), j.snapshot_date == opened.snapshot_date]
    j = j.join(opened, keys2, "left").select(j["*"], opened["_open_cents"])
    ageing = inv.where(F.col("ad").isNotNull() & F.col("pd").isNull()).groupBy("debtor_id").agg(
        F.avg(F.datediff(as_date(e0), F.col("ad")).cast("double")).alias("avg_ageing"))
    j = j.join(ageing, j.debtor_id.eqNullSafe(ageing.debtor_id), "left").select(j["*"], ageing["avg_ageing"])
    zero = F.lit(0).cast("long")
    return j.select(
        "snapshot_date", "debtor_id",
        F.coalesce("invoice_approved", zero).alias("invoice_approved"),
        F.coalesce(dollars("_ac"), F.lit(0.0)).alias("invoice_approved_dollars"),
        F.coalesce("invoice_paid", zero).alias("invoice_paid"),
        F.coalesce(dollars("_pc"), F.lit(0.0)).alias("invoice_paid_dollars"),
        "dtp",
        F.coalesce("open_invoices_till_date", zero).alias("open_invoices_till_date"),
        F.coalesce(dollars("_open_cents"), F.lit(0.0)).alias("open_invoices_in_point"),
        F.coalesce("no_of_clients", zero).alias("no_of_clients"),
        "avg_ageing",
    )


TREND_MEASURES = ["invoice_approved", "invoice_approved_dollars", "invoice_paid", "invoice_paid_dollars", "open_invoices_in_point"]


def payment_trend_recomputed(t: Tables, as_of, step: str = "weekly", count: int = 5) -> DataFrame:
    """Five payment measures of every debtor over the last `count + 1` weeks or days
    ending at any `as_of`, one row per measure, computed from the invoices. A weekly
    trend also has the week so far (is_partial), which starts on its Monday."""
    end = to_date(as_of)
    days = {"weekly": 7, "daily": 1}[step]
    if count < 1:
        raise ValueError("count must be at least 1")
    periods = range_metrics(t, end - _dt.timedelta(days=days * count), end, days).withColumn("is_partial", F.lit(False))
    if step == "weekly":
        periods = periods.unionByName(range_metrics(t, end, end, end.isoweekday()).withColumn("is_partial", F.lit(True)))
    return periods.withColumns({x: F.col(x).cast("double") for x in TREND_MEASURES}).unpivot(
        ["debtor_id", "snapshot_date", "is_partial"], TREND_MEASURES, "metric", "value")


def _step_balance(steps: DataFrame, n: int, s0: _dt.date, count: int) -> DataFrame:
    """Open cents per debtor at snapshot indexes [k1, k2] (NULL-safe keys)."""
    rows = steps.where(F.col("k1") <= F.col("k2")).select(
        "debtor_id",
        F.inline(F.array(
            F.struct(F.col("k1").alias("k"), F.coalesce(F.col(AMOUNT), F.lit(0)).cast("long").alias("d")),
            F.struct(F.when(F.col("k2") + 1 < count, F.col("k2") + 1).alias("k"),
                     (-F.coalesce(F.col(AMOUNT), F.lit(0))).cast("long").alias("d")),
        )),
    ).where(F.col("k").isNotNull())
    deltas = rows.groupBy("debtor_id", "k").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("debtor_id").orderBy("k")
    runs = deltas.select(
        "debtor_id", "k",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_open_cents"),
        F.coalesce(F.lead("k").over(w) - 1, F.lit(count - 1)).alias("_kend"),
    )
    return runs.select(
        "debtor_id",
        F.explode(F.sequence("k", "_kend")).alias("_k"), "_open_cents",
    ).select("debtor_id", F.date_add(as_date(s0), (F.col("_k") * n).cast("int")).alias("snapshot_date"),
             "_open_cents")


def densify(t: Tables, as_of, grain: str, h: Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """A gap-free chart series: every calendar snapshot of the grain for each
    registration in its report, plus (weekly, monthly) the to-date row
    flagged is_partial. Missing flows are 0, dtp stays NULL, and the open
    balance is carried forward, then 0."""
    spec = period_spec(grain, as_of, h)
    closed = period_metrics(t, as_of, grain, h)
    cols = ["invoice_approved", "invoice_approved_dollars", "invoice_paid", "invoice_paid_dollars", "dtp",
            "open_invoices_in_point", "no_of_clients"]
    regs = closed.select("id", "mc", "dot").distinct()
    # Every registration on every calendar snapshot: the calendar (a few
    # hundred dates at most, fixed by the grain) is generated per row.
    spine = spec.spine
    grid = regs.select("*", F.explode(spine.grain.sequence(spine.lo, spine.hi)).alias("snapshot_date")).alias("g")
    got = closed.select(F.col("id").alias("_i"), F.col("mc").alias("_m"), F.col("dot").alias("_d"),
                        F.col("snapshot_date").alias("_s"), *cols)
    keys = [F.col("g.id") == got._i, F.col("g.mc").eqNullSafe(got._m), F.col("g.dot").eqNullSafe(got._d),
            F.col("g.snapshot_date") == got._s]
    dense = grid.join(got, keys, "left").select(
        F.col("g.id").alias("id"), F.col("g.mc").alias("mc"), F.col("g.dot").alias("dot"),
        F.col("g.snapshot_date").alias("snapshot_date"), F.lit(False).alias("is_partial"), *cols)
    parts = [dense]
    if grain in ("weekly", "monthly"):
        to_date_rows = period_metrics(t, as_of, "week_to_date" if grain == "weekly" else "month_to_date", h)
        current = to_date_rows.select(F.col("id").alias("_i"), F.col("mc").alias("_m"), F.col("dot").alias("_d"), *cols)
        # Every registration has a partial row, also one without activity in the current period.
        partial = regs.join(current, [regs.id == current._i, regs.mc.eqNullSafe(current._m),
                                      regs.dot.eqNullSafe(current._d)], "left")
        parts.append(partial.select("id", "mc", "dot", F.lit(as_date(as_of)).alias("snapshot_date"),
                                    F.lit(True).alias("is_partial"), *cols))
    allrows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    w = (Window.partitionBy("id", "mc", "dot").orderBy("snapshot_date", "is_partial")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    zero = F.lit(0).cast("long")
    return allrows.select(
        "id", "mc", "dot", "snapshot_date", "is_partial",
        F.coalesce("invoice_approved", zero).alias("invoice_approved"),
        F.coalesce("invoice_approved_dollars", F.lit(0.0)).alias("invoice_approved_dollars"),
        F.coalesce("invoice_paid", zero).alias("invoice_paid"),
        F.coalesce("invoice_paid_dollars", F.lit(0.0)).alias("invoice_paid_dollars"),
        "dtp",
        F.coalesce(F.last("open_invoices_in_point", ignorenulls=True).over(w), zero).alias("open_invoices_in_point"),
        F.coalesce("no_of_clients", zero).alias("no_of_clients"),
    )


def rating_weekly_rollup(weekly: DataFrame) -> DataFrame:
    """Weekly activity and open dollars summed by credit rating."""
    per = weekly.select("id", "snapshot_date", "rating", "invoice_approved", "invoice_approved_dollars",
                        "invoice_paid", "invoice_paid_dollars", "open_invoices_in_point").dropDuplicates(
        ["id", "snapshot_date"])
    return per.groupBy("rating", "snapshot_date").agg(
        F.countDistinct("id").alias("debtors"),
        F.sum("invoice_approved").alias("invoice_approved"),
        F.sum("invoice_approved_dollars").alias("invoice_approved_dollars"),
        F.sum("invoice_paid").alias("invoice_paid"),
        F.sum("invoice_paid_dollars").alias("invoice_paid_dollars"),
        F.sum("open_invoices_in_point").alias("open_invoices_in_point"),
    )
