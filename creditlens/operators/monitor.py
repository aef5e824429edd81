"""Exhaustion monitor: who is at or over the limit, for how long, how often.

"Exhausted" compares stored open volume with the limit using >= (equality
counts), unlike the limit model, which uses a strict >.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.config import (
    BYPASS_PATTERN,
    DEFAULT_HORIZONS,
    LIMIT_EXCEEDED_PATTERN,
    RED_FLAG_PATTERN,
)
from creditlens.functions.calendar import daily_spine, snapshots_of_event, to_date, weekly_spine
from creditlens.functions.columns import (
    AMOUNT,
    as_date,
    contains_text,
    dollars,
    in_period,
    midnight,
    open_at,
    safe_ratio,
    whole_days,
    whole_dollars,
)
from creditlens.operators import exposure as ex
from creditlens.operators.intervals import dedupe_by
from creditlens.operators.skew import key_counts, split_join
from creditlens.sources.tables import Tables

BLOCKED_LIMIT_CENTS = 100  # sentinel limit of blocked debtors, excluded from monitoring


def _position(debtors: DataFrame, brokers: DataFrame) -> DataFrame:
    pos = debtors.select(
        "id", "name",
        whole_dollars("debtor_limit").alias("debtor_limit"),
        whole_dollars("approved_total").alias("approved_total"),
    )
    dots = brokers.where(F.col("debtor_id").isNotNull()).select(F.col("debtor_id").alias("_did"), "dot")
    return pos.join(dots, pos.id == dots._did, "left").select(
        "id", "name", "debtor_limit", "approved_total", "dot"
    ).distinct()


def exhausted_debtors(t: Tables) -> DataFrame:
    """Active debtors whose stored open volume is at or over their limit
    (sentinel limit excluded), in whole dollars, one row per registry number."""
    d = t.debtors.where(
        (F.col("status") == F.lit(ex.ACTIVE))
        & F.col("debtor_limit").isNotNull()
        & (F.col("debtor_limit") != F.lit(BLOCKED_LIMIT_CENTS))
        & (F.col("approved_total") >= F.col("debtor_limit"))
    )
    return _position(d, t.brokers)


def debtor_position(t: Tables, ids=None) -> DataFrame:
    """Limit, stored open volume and registry number of the chosen debtors
    (all when `ids` is None), with no status or exhaustion test."""
    d = t.debtors
    chosen = ex._ids_frame(ids, t.debtors, "id")
    if chosen is not None:
        d = d.join(chosen, "id", "left_semi")
    return _position(d, t.brokers)


def exhaustion_count(exhausted: DataFrame) -> DataFrame:
    """Number of distinct exhausted debtors (one row)."""
    return exhausted.agg(F.countDistinct("id").alias("exhausted_debtors"))


def resolve_debtor(t: Tables, name: str | None = None, dot: str | None = None, id: str | None = None) -> DataFrame:
    """Exact lookup by name, else registry number, else id (the first given
    wins). Returns every match with its registry numbers; nothing when no
    parameter is given."""
    d = t.debtors
    if name is not None:
        d = d.where(F.col("name") == F.lit(name))
    elif dot is not None:
        hits = t.brokers.where(F.col("dot") == F.lit(dot)).select(F.col("debtor_id").alias("id"))
        d = d.join(hits, "id", "left_semi")
    elif id is not None:
        d = d.where(F.col("id") == F.lit(id))
    else:
        d = d.where(F.lit(False))
    dots = t.brokers.where(F.col("debtor_id").isNotNull()).select(F.col("debtor_id").alias("_did"), "dot")
    return d.join(dots, d.id == dots._did, "left").select("id", "name", "dot").distinct()


def open_volume_lifetime(t: Tables, as_of, exhausted: DataFrame | None = None) -> DataFrame:
    """Daily open volume since onboarding for each exhausted debtor."""
    exhausted = exhausted_debtors(t) if exhausted is None else exhausted
    ids = exhausted.select("id").distinct()
    deb = t.debtors.join(ids, "id", "left_semi").select("id", "created_at")
    return ex.open_volume_lifetime_for(t, deb, as_of)


def _lifetime_debtors(t: Tables, volume: DataFrame) -> DataFrame:
    return t.debtors.join(volume.select("id").distinct(), "id", "left_semi").select("id", "created_at")


def limit_history_lifetime(t: Tables, as_of, volume: DataFrame | None = None) -> DataFrame:
    """Limit in force on each date since onboarding for the debtors that have
    lifetime open volume."""
    volume = open_volume_lifetime(t, as_of) if volume is None else volume
    return ex.limit_history_for(t, _lifetime_debtors(t, volume), as_of)


def _daily(series: DataFrame) -> DataFrame:
    """A series of one row per day, to be joined by sorting. Spark sizes it by the
    ranges it was expanded from, hundreds of times too small, and would send all
    of it through the driver to every executor."""
    return series.hint("merge")


def exhaustion_ageing(volume: DataFrame, limits: DataFrame) -> DataFrame:
    """Length of each debtor's latest run of exhausted days, plus one.

    Pairs are (id, date) present in both inputs; a pair is exhausted when the
    open amount reaches the limit. Counting from the newest pair back to the
    first non-exhausted one is the number of exhausted pairs dated after the
    latest non-exhausted pair.
    """
    pairs = volume.select("id", "snapshot_date", "approved_cents").join(
        _daily(limits.select("id", "snapshot_date", "limit_cents")), ["id", "snapshot_date"]
    )
    flag = F.coalesce(F.col("approved_cents") >= F.col("limit_cents"), F.lit(False))
    last_ok = F.max(F.when(~flag, F.col("snapshot_date"))).over(Window.partitionBy("id"))
    marked = pairs.select("id", "snapshot_date", flag.alias("_hit"), last_ok.alias("_last_ok"))
    in_streak = F.col("_hit") & (F.col("_last_ok").isNull() | (F.col("snapshot_date") > F.col("_last_ok")))
    per = marked.groupBy("id").agg(F.sum(F.when(in_streak, 1).otherwise(0)).alias("_streak"))
    return per.select("id", (F.col("_streak") + 1).cast("long").alias("ageing"))


def invoice_flags(updates: DataFrame) -> DataFrame:
    """Per invoice: whether any status says the broker limit was exceeded and
    whether any note mentions a red-flag review or a bypass (case-sensitive
    substrings; NULL never matches)."""
    def as_int(c):
        return F.max(c.cast("int"))

    return updates.groupBy("invoice_id").agg(
        as_int(contains_text("update_status", LIMIT_EXCEEDED_PATTERN)).alias("limit_exceeded"),
        as_int(contains_text("notes", RED_FLAG_PATTERN)).alias("flagged_redd"),
        as_int(contains_text("notes", BYPASS_PATTERN)).alias("bypass_flag"),
    )


def breach_invoices(t: Tables, as_of, volume: DataFrame | None = None,
                    days: int = DEFAULT_HORIZONS.breach_days) -> DataFrame:
    """Invoices of the debtors with lifetime open volume, with flags for those
    created in the last `days` days and days to pay for those paid then."""
    volume = open_volume_lifetime(t, as_of) if volume is None else volume
    since = midnight(as_date(to_date(as_of) - _dt.timedelta(days=days)))
    ids = volume.select(F.col("id").alias("debtor_id")).distinct()
    inv = dedupe_by(split_join(
        t.invoices.select("id", "debtor_id", "created_at", "approved_date", "paid_date"),
        ids, "debtor_id", "left_semi", "id",
    ))
    recent = F.col("created_at") >= since
    # Flags are only kept for invoices created in the window; any invoice so
    # created qualifies (the join below keeps the chosen debtors' rows).
    flags = invoice_flags(t.invoice_updates).withColumnRenamed("invoice_id", "_fid")
    recent_inv = t.invoices.where(recent).select(F.col("id").alias("_rid"))
    flags = flags.join(recent_inv, flags._fid == recent_inv._rid, "left_semi")
    out = inv.join(flags, inv.id == flags._fid, "left")

    def masked(c):
        return F.when(recent, F.col(c)).cast("int").alias(c)

    return out.select(
        "id", "debtor_id", "created_at", "approved_date", "paid_date",
        F.when(recent, F.col("id")).alias("invoice_id_created_l30"),
        masked("limit_exceeded"), masked("flagged_redd"), masked("bypass_flag"),
        F.when(F.col("paid_date") >= since, whole_days("approved_date", "paid_date")).cast("long").alias("dtp"),
    )


def breach_summary(breaches: DataFrame) -> DataFrame:
    """Per debtor: invoices created and flagged in the window, percent flagged
    (0-100) and mean days to pay."""
    created = F.col("invoice_id_created_l30").isNotNull()
    g = breaches.groupBy("debtor_id").agg(
        F.countDistinct(F.when(created, F.col("id"))).alias("invoice_created_l30"),
        F.countDistinct(F.when(created & (F.col("limit_exceeded") == 1), F.col("id"))).alias("invoice_flagged_l30"),
        F.avg(F.col("dtp").cast("double")).alias("avg_dtp_l30"),
    )
    return g.select(
        "debtor_id", "invoice_created_l30", "invoice_flagged_l30", "avg_dtp_l30",
        (F.lit(100.0) * safe_ratio("invoice_flagged_l30", "invoice_created_l30")).alias("perc_invoices_flagged_l30"),
    )


def debtor_scorecard(t: Tables, as_of, exhausted: DataFrame | None = None) -> DataFrame:
    """Streak length, limit, volume, excess and last-30-day breach activity
    per debtor: full outer joins of ageing, exhausted debtors and breaches."""
    exhausted = exhausted_debtors(t) if exhausted is None else exhausted
    volume = open_volume_lifetime(t, as_of, exhausted)
    limits = limit_history_lifetime(t, as_of, volume)
    ageing = exhaustion_ageing(volume, limits).withColumnRenamed("id", "_aid")
    exh = exhausted.withColumnRenamed("id", "_eid")
    summary = breach_summary(breach_invoices(t, as_of, volume))
    j = ageing.join(exh, ageing._aid == exh._eid, "full")
    j = j.select("*", F.coalesce("_aid", "_eid").alias("_id"))
    j = j.join(summary, j._id == summary.debtor_id, "full")
    return j.select(
        F.coalesce("_id", "debtor_id").alias("id"),
        "ageing", "name", "debtor_limit",
        F.col("approved_total").alias("open_invoice_volume"),
        "dot",
        (F.col("approved_total") - F.col("debtor_limit")).alias("limit_exceeded_by"),
        "debtor_id", "invoice_created_l30", "invoice_flagged_l30", "avg_dtp_l30", "perc_invoices_flagged_l30",
    )


# Overlapping streak-length cohorts: label, sort order, test on ageing.
AGEING_COHORTS = [
    ("brokers exhausted today", 1, lambda a: a == 1),
    ("brokers exhausted since the last 7 days", 2, lambda a: a <= 7),
    ("brokers exhausted since the last 15 days", 3, lambda a: a <= 15),
    ("brokers exhausted for more than 15 days", 4, lambda a: a > 15),
]

# Non-overlapping streak-length buckets.
AGEING_BUCKETS = [
    ("1 day", 1, lambda a: a == 1),
    ("2-7 days", 2, lambda a: (a >= 2) & (a <= 7)),
    ("8-15 days", 3, lambda a: (a >= 8) & (a <= 15)),
    ("more than 15 days", 4, lambda a: a > 15),
]


def _cohort_counts(scorecard: DataFrame, cohorts) -> DataFrame:
    rows = scorecard.where(F.col("ageing").isNotNull())
    a = F.col("ageing")
    counts = rows.agg(*[
        F.countDistinct(F.when(test(a), F.col("id"))).alias(f"c{order}") for _, order, test in cohorts
    ])
    stacked = F.array(*[
        F.struct(F.lit(label).alias("ageing_cohort"), F.lit(order).cast("int").alias("sort_order"),
                 F.col(f"c{order}").cast("long").alias("broker_count"))
        for label, order, _ in cohorts
    ])
    return counts.select(F.inline(stacked))


def ageing_cohorts(scorecard: DataFrame) -> DataFrame:
    """Distinct exhausted debtors per overlapping streak cohort (four rows)."""
    return _cohort_counts(scorecard, AGEING_COHORTS)


def ageing_cohorts_exclusive(scorecard: DataFrame) -> DataFrame:
    """Distinct exhausted debtors per non-overlapping streak bucket (four rows)."""
    return _cohort_counts(scorecard, AGEING_BUCKETS)


# Limit bands in whole dollars: label, sort order (largest band first), lower
# bound (exclusive, or inclusive equality for the 10k band) and upper bound.
LIMIT_BANDS = [
    ("greater than 100k", 1, 100000, None),
    ("80k to 100k", 2, 80000, 100000),
    ("60k to 80k", 3, 60000, 80000),
    ("40k to 60k", 4, 40000, 60000),
    ("20k to 40k", 5, 20000, 40000),
    ("10k to 20k", 6, 10000, 20000),
    ("10k", 7, None, 10000),
]


def limit_band(limit_col) -> tuple:
    lim = F.col(limit_col) if isinstance(limit_col, str) else limit_col
    label = F.lit(None).cast("string")
    order = F.lit(None).cast("int")
    for name, o, lo, hi in reversed(LIMIT_BANDS):
        if lo is None:
            test = lim == F.lit(hi)
        elif hi is None:
            test = lim > F.lit(lo)
        else:
            test = (lim > F.lit(lo)) & (lim <= F.lit(hi))
        label = F.when(test, F.lit(name)).otherwise(label)
        order = F.when(test, F.lit(o)).otherwise(order)
    return label, order


def limit_cohorts(scorecard: DataFrame) -> DataFrame:
    """Distinct exhausted debtors per limit band, bands with debtors only."""
    label, order = limit_band("debtor_limit")
    rows = scorecard.where(F.col("ageing").isNotNull()).select(
        "id", label.alias("limit_cohort"), order.alias("sort_order")
    ).where(F.col("limit_cohort").isNotNull())
    return rows.groupBy("limit_cohort", "sort_order").agg(F.countDistinct("id").alias("broker_count")).select(
        "limit_cohort", F.col("sort_order").cast("int"), "broker_count"
    )


def exposure_vs_limit(t: Tables, as_of, days: int = DEFAULT_HORIZONS.trailing_days, ids=None) -> DataFrame:
    """Daily balance beside the limit over the trailing window, with the
    exceed flag and a breach-start flag on the day before a false-to-true
    change."""
    vol = ex.open_volume_trailing(t, as_of, days, ids=ids).withColumnRenamed("id", "_vid")
    lim = ex.limit_history_trailing(t, as_of, days, ids=ids).withColumnRenamed("snapshot_date", "_ld")
    j = vol.join(lim, (vol._vid == lim.original_id) & (vol.snapshot_date == lim._ld), "full").select(
        F.coalesce("_vid", "original_id").alias("id"),
        F.coalesce("snapshot_date", "_ld").alias("snapshot_date"),
        F.coalesce("approved_amount", F.lit(0.0)).alias("approved_amount"),
        "debtor_limit",
    )
    return flag_breaches(j)


def flag_breaches(daily: DataFrame) -> DataFrame:
    """Add `limit_exceed` (balance at or over a known limit) and
    `breach_start` (1 on a non-exceeded date whose next date of the same id
    is exceeded) to rows (id, snapshot_date, approved_amount, debtor_limit)."""
    exceed = F.coalesce(F.col("approved_amount") >= F.col("debtor_limit"), F.lit(False))
    j = daily.withColumn("limit_exceed", exceed)
    w = Window.partitionBy("id").orderBy("snapshot_date")
    nxt = F.lead("limit_exceed").over(w)
    return j.select(
        "id", "snapshot_date", "approved_amount", "debtor_limit", "limit_exceed",
        F.when(~F.col("limit_exceed") & F.coalesce(nxt, F.lit(False)), 1).otherwise(0).alias("breach_start"),
    )


def utilization_summary(t: Tables, as_of, ids=None, days: int = DEFAULT_HORIZONS.trailing_days) -> DataFrame:
    """Per debtor position: utilization, excess, highest and lowest limit and
    number of exhaustion episodes over the trailing window."""
    pos = debtor_position(t, ids)
    evl = exposure_vs_limit(t, as_of, days, ids=ids)
    per = evl.groupBy(F.col("id").alias("_xid")).agg(
        F.max("debtor_limit").alias("max_limit_l90d"),
        F.min("debtor_limit").alias("min_limit_l90d"),
        F.sum("breach_start").cast("long").alias("_ex"),
    )
    j = pos.join(per, pos.id == per._xid, "left")
    return j.select(
        "id", "name", "dot", "debtor_limit",
        F.col("approved_total").alias("open_invoice_volume"),
        safe_ratio("approved_total", F.when(F.col("debtor_limit") != 0, F.col("debtor_limit"))).alias("utilization_rate"),
        (F.col("approved_total") - F.col("debtor_limit")).alias("unnaturality"),
        "max_limit_l90d", "min_limit_l90d",
        F.coalesce("_ex", F.lit(0).cast("long")).alias("no_of_exhaustions_l90d"),
    )


def exhaustion_episodes(evl: DataFrame, as_of) -> DataFrame:
    """Maximal runs of consecutive exhausted dates per debtor (gaps-and-
    islands: consecutive dates share date minus row number)."""
    rows = evl.where(F.col("limit_exceed"))
    w = Window.partitionBy("id").orderBy("snapshot_date")
    island = F.date_sub(F.col("snapshot_date"), F.row_number().over(w).cast("int"))
    g = rows.select("*", island.alias("_island")).groupBy("id", "_island").agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        F.max(F.col("approved_amount") - F.col("debtor_limit")).alias("peak_excess"),
    )
    return g.select("id", "start_date", "end_date", "days", "peak_excess",
                    (F.col("end_date") == as_date(as_of)).alias("open_at_end"))


def portfolio_daily_exposure(evl: DataFrame, as_of, days: int = DEFAULT_HORIZONS.trailing_days) -> DataFrame:
    """Portfolio totals per date of the trailing window (every date present)."""
    spine = daily_spine(as_of, days)
    per = evl.groupBy("snapshot_date").agg(
        F.countDistinct(F.when(F.col("approved_amount") > 0, F.col("id"))).alias("debtors_open"),
        F.sum("approved_amount").alias("total_open"),
        F.sum("debtor_limit").alias("total_limit"),
        F.countDistinct(F.when(F.col("limit_exceed"), F.col("id"))).alias("debtors_exhausted"),
    )
    # The calendar has days + 1 rows, a fixed bound: safe to broadcast.
    cal = F.broadcast(spine.frame(evl.sparkSession))
    return cal.join(per, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce("debtors_open", F.lit(0).cast("long")).alias("debtors_open"),
        F.coalesce("total_open", F.lit(0.0)).alias("total_open"),
        F.coalesce("total_limit", F.lit(0.0)).alias("total_limit"),
        F.coalesce("debtors_exhausted", F.lit(0).cast("long")).alias("debtors_exhausted"),
    )


def client_exposure(t: Tables, as_of) -> DataFrame:
    """Open volume owed to each client at as_of midnight, across debtors."""
    tick = midnight(as_date(as_of))
    inv = dedupe_by(
        t.invoices.where(open_at(tick)).select("id", "debtor_id", "client_id", AMOUNT)
    )
    per = inv.groupBy("client_id").agg(
        F.sum(AMOUNT).alias("_cents"),
        F.count("id").alias("open_invoices"),
        F.countDistinct("debtor_id").alias("debtors"),
    )
    # The portfolio total is a scalar subquery: one value, no join.
    total = per.agg(F.sum("_cents").alias("_total")).scalar()
    return per.select(
        "client_id", dollars("_cents").alias("open_dollars"), "open_invoices", "debtors",
        (F.lit(100.0) * safe_ratio(dollars("_cents"), dollars(total))).alias("share_pct"),
    )


def flag_rate_weekly(t: Tables, as_of, lookback_days: int = 365) -> DataFrame:
    """Weekly share of newly created invoices flagged as over the broker
    limit, per debtor, on the Mondays of the weekly report."""
    spine = weekly_spine(as_of, lookback_days)
    inv = dedupe_by(
        t.invoices.where(
            (F.col("created_at") > midnight(F.date_sub(spine.lo, 7))) & (F.col("created_at") <= midnight(spine.hi))
        ).select("id", "debtor_id", "created_at")
    )
    weeks = inv.select("id", "debtor_id", F.explode(snapshots_of_event("created_at", spine, 7)).alias("snapshot_date"))
    flags = invoice_flags(t.invoice_updates).where(F.col("limit_exceeded") == 1).select(F.col("invoice_id").alias("_fid"))
    j = weeks.join(flags, weeks.id == flags._fid, "left")
    g = j.groupBy("debtor_id", "snapshot_date").agg(
        F.countDistinct("id").alias("created"),
        F.countDistinct(F.when(F.col("_fid").isNotNull(), F.col("id"))).alias("flagged"),
    )
    return g.select("debtor_id", "snapshot_date", "created", "flagged",
                    (F.lit(100.0) * safe_ratio("flagged", "created")).alias("pct_flagged"))


# Age bands of open receivables, in complete days since approval:
# output column, lowest age, highest age (None: no upper end).
RECEIVABLE_AGE_BANDS = [
    ("dollars_0_30", 0, 30),
    ("dollars_31_60", 31, 60),
    ("dollars_61_90", 61, 90),
    ("dollars_over_90", 91, None),
]


def reconcile_open_volume(t: Tables, as_of) -> DataFrame:
    """Each active debtor's stored open volume beside that of its invoices open at
    `as_of` midnight, in dollars, and whether either is at or over the limit: where
    they disagree, an exhaustion alert is false or missing."""
    inv = dedupe_by(t.invoices.where(open_at(midnight(as_date(as_of)))).select("id", "debtor_id", AMOUNT), unique=t.unique_invoices)
    owed = inv.groupBy("debtor_id").agg(F.sum(AMOUNT).alias("_owed"))
    both = ex.active_debtors(t.debtors).join(owed, F.col("id") == F.col("debtor_id"), "left").withColumn(
        "_owed", F.coalesce("_owed", F.lit(0).cast("long")))

    def exhausted(volume):
        return F.coalesce((F.col("debtor_limit") != BLOCKED_LIMIT_CENTS) & (F.col(volume) >= F.col("debtor_limit")), F.lit(False))

    return both.select(
        "id", dollars("approved_total").alias("stored_open"), dollars("_owed").alias("invoice_open"),
        dollars(F.col("approved_total") - F.col("_owed")).alias("difference"),
        exhausted("approved_total").alias("exhausted_by_stored"), exhausted("_owed").alias("exhausted_by_invoices"))


def receivables_ageing(t: Tables, as_of) -> DataFrame:
    """Open dollars per debtor at as_of midnight, split by how many complete
    days ago each open invoice was approved (0-30, 31-60, 61-90, over 90):
    the receivables ageing view. One aggregation per debtor with map-side
    partial sums, so a debtor owning much of the book never meets one task
    unaggregated."""
    tick = midnight(as_date(as_of))
    inv = dedupe_by(t.invoices.where(open_at(tick)).select("id", "debtor_id", AMOUNT, "approved_date"))
    age = whole_days("approved_date", tick)
    zero = F.lit(0).cast("long")

    def band_cents(lo, hi):
        inside = (age >= lo) if hi is None else ((age >= lo) & (age <= hi))
        return F.coalesce(F.sum(F.when(inside, F.col(AMOUNT))), zero)

    g = inv.groupBy("debtor_id").agg(
        F.count("id").alias("open_invoices"),
        F.coalesce(F.sum(AMOUNT), zero).alias("_open"),
        *[band_cents(lo, hi).alias(f"_{name}") for name, lo, hi in RECEIVABLE_AGE_BANDS],
    )
    return g.select(
        "debtor_id", "open_invoices", dollars("_open").alias("open_dollars"),
        *[dollars(f"_{name}").alias(name) for name, _, _ in RECEIVABLE_AGE_BANDS],
    )


def payment_delay_drift(t: Tables, as_of, recent_days: int = 30, prior_days: int = 90) -> DataFrame:
    """Per debtor: mean days to pay of invoices paid in the last
    `recent_days` days before as_of midnight against those paid in the
    `prior_days` days before that, and the change (positive: paying
    slower). Debtors with a payment in either window appear."""
    tick = midnight(as_date(as_of))
    recent_end = tick
    prior_end = F.timestamp_add("DAY", F.lit(-recent_days), tick)
    inv = dedupe_by(
        t.invoices.where(
            F.col("approved_date").isNotNull()
            & in_period("paid_date", tick, recent_days + prior_days)
        ).select("id", "debtor_id", "approved_date", "paid_date")
    )
    dtp = whole_days("approved_date", "paid_date").cast("double")
    recent = in_period("paid_date", recent_end, recent_days)
    prior = in_period("paid_date", prior_end, prior_days)
    g = inv.groupBy("debtor_id").agg(
        F.count(F.when(recent, F.col("id"))).alias("recent_paid"),
        F.avg(F.when(recent, dtp)).alias("recent_avg_dtp"),
        F.count(F.when(prior, F.col("id"))).alias("prior_paid"),
        F.avg(F.when(prior, dtp)).alias("prior_avg_dtp"),
    )
    change = F.col("recent_avg_dtp") - F.col("prior_avg_dtp")
    return g.select(
        "debtor_id", "recent_paid", "recent_avg_dtp", "prior_paid", "prior_avg_dtp",
        change.alias("dtp_change"), F.coalesce(change > 0, F.lit(False)).alias("slowing"),
    )


def client_cross_exposure(t: Tables, as_of) -> DataFrame:
    """Per client: open dollars at as_of midnight across all debtors, the
    part owed by debtors that are exhausted now, its share, and how many
    debtors of each kind. Invoices are first summed per (client, debtor),
    so the per-debtor flag joins one row per pair, never raw invoices."""
    tick = midnight(as_date(as_of))
    inv = dedupe_by(t.invoices.where(open_at(tick)).select("id", "debtor_id", "client_id", AMOUNT))
    pairs = inv.groupBy("client_id", "debtor_id").agg(F.sum(AMOUNT).alias("_cents"))
    exhausted = exhausted_debtors(t).select(F.col("id").alias("debtor_id"), F.lit(True).alias("_ex")).distinct()
    # A debtor with very many clients spreads over tasks by client.
    j = split_join(pairs, exhausted, "debtor_id", "left", "client_id", counts=key_counts(pairs, "debtor_id"))
    ex_flag = F.coalesce(F.col("_ex"), F.lit(False))
    g = j.groupBy("client_id").agg(
        F.sum("_cents").alias("_open"),
        F.coalesce(F.sum(F.when(ex_flag, F.col("_cents"))), F.lit(0).cast("long")).alias("_exh"),
        F.countDistinct("debtor_id").alias("debtors"),
        F.countDistinct(F.when(ex_flag, F.col("debtor_id"))).alias("exhausted_debtors"),
    )
    return g.select(
        "client_id", dollars("_open").alias("open_dollars"), dollars("_exh").alias("exhausted_dollars"),
        (F.lit(100.0) * safe_ratio("_exh", "_open")).alias("exhausted_share_pct"),
        "debtors", "exhausted_debtors",
    )


def client_payment_behaviour(invoices: DataFrame, late_days: int = 60) -> DataFrame:
    """Per client across all debtors: invoices paid, mean days to pay, the
    share paid after more than `late_days` days, and how many debtors were
    involved and paid late. Invoices are summed per (client, debtor) first, so
    distinct debtors are counted without a second pass."""
    inv = dedupe_by(invoices.where(F.col("approved_date").isNotNull() & F.col("paid_date").isNotNull()).select(
        "id", "debtor_id", "client_id", "approved_date", "paid_date"))
    days = whole_days("approved_date", "paid_date")
    pairs = inv.groupBy("client_id", "debtor_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(days).alias("_days"), F.count(F.when(days > late_days, 1)).alias("_late"))
    known = F.col("debtor_id").isNotNull()
    g = pairs.groupBy("client_id").agg(
        F.sum("_n").alias("invoices_paid"), F.sum("_days").alias("_days"), F.sum("_late").alias("_late"),
        F.count(F.when(known, 1)).alias("debtors"), F.count(F.when(known & (F.col("_late") > 0), 1)).alias("late_debtors"))
    return g.select(
        "client_id", "invoices_paid", safe_ratio("_days", "invoices_paid").alias("mean_days_to_pay"),
        (F.lit(100.0) * safe_ratio("_late", "invoices_paid")).alias("late_share_pct"), "debtors", "late_debtors")


def utilization_trend(t: Tables, as_of, days: int = 364) -> DataFrame:
    """Per active debtor and week (Monday start) of the `days + 1` dates
    ending at as_of: peak open dollars, peak utilization (open volume over
    the limit in force, in percent) and days at or over the limit, counting
    days with both an open balance and a limit. Both daily series are
    already one row per (debtor, date), so the join and the weekly roll-up
    never see raw invoices."""
    vol = ex.open_volume_trailing(t, as_of, days).withColumnRenamed("id", "_vid")
    lim = ex.limit_history_trailing(t, as_of, days).withColumnRenamed("snapshot_date", "_ld")
    j = vol.join(_daily(lim), (vol._vid == lim.original_id) & (vol.snapshot_date == lim._ld))
    d = F.col("snapshot_date")
    monday = F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))
    g = j.groupBy(F.col("_vid").alias("id"), monday.alias("week_start")).agg(
        F.max("approved_amount").alias("peak_open_dollars"),
        F.max(safe_ratio("approved_amount", "debtor_limit")).alias("_peak"),
        F.count(F.when(F.col("approved_amount") >= F.col("debtor_limit"), True)).alias("days_at_or_over_limit"),
        F.count(F.lit(1)).alias("days"),
    )
    return g.select("id", "week_start", "peak_open_dollars", (F.lit(100.0) * F.col("_peak")).alias("peak_utilization_pct"),
                    "days_at_or_over_limit", "days")
