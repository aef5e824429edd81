"""Hand-built cases for the time-boundary rules, the limit model branches,
the exhaustion monitor and the profile measures. All rows are made up for
the tests."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from builders import d, debtor, invoice, tables, ts
from creditlens.functions.calendar import DAY, Spine, monthly_spine, snapshots_of_event
from creditlens.functions.columns import whole_days
from creditlens.operators import exposure as ex
from creditlens.operators import limits as lm
from creditlens.operators import monitor as mo
from creditlens.operators import periods as pm
from creditlens.operators import profile as pr
from creditlens.sources import schemas

AS_OF = d("2001-06-13")  # a Wednesday


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


# ---- open balance edges -------------------------------------------------

def test_open_edges(spark):
    t = tables(spark, debtors=[debtor("1")],
               invoices=[invoice("i1", "1", 1000, "2001-01-01 00:00:00", "2001-01-03 00:00:00")])
    out = ex.daily_open_volume(t.invoices, d("2000-12-30"), d("2001-01-05"))
    assert [r.snapshot_date for r in out.orderBy("snapshot_date").collect()] == [d("2001-01-02"), d("2001-01-03")]


def test_same_day_payment_is_never_open(spark):
    t = tables(spark, invoices=[invoice("i1", "1", 1000, "2001-01-01 09:00:00", "2001-01-01 17:00:00")])
    assert ex.daily_open_volume(t.invoices, d("2000-12-30"), d("2001-01-05")).count() == 0


def test_zero_amount_gives_a_zero_row(spark):
    t = tables(spark, debtors=[debtor("1")], invoices=[invoice("i1", "1", 0, "2001-06-10 10:00:00")])
    out = ex.open_volume_trailing(t, AS_OF, days=1)
    assert rows(out, "snapshot_date", "approved_amount") == [(d("2001-06-12"), 0.0), (d("2001-06-13"), 0.0)]


def test_all_null_amounts_give_null(spark):
    t = tables(spark, debtors=[debtor("1")], invoices=[invoice("i1", "1", None, "2001-06-12 10:00:00")])
    out = ex.open_volume_trailing(t, AS_OF, days=0)
    assert rows(out, "approved_amount") == [(None,)]


def test_repeated_invoice_rows_count_once(spark):
    row = invoice("i1", "1", 500, "2001-06-12 10:00:00")
    t = tables(spark, debtors=[debtor("1")], invoices=[row, row, row])
    assert rows(ex.open_volume_trailing(t, AS_OF, days=0), "approved_amount") == [(5.0,)]


def test_eastern_monday_tick(spark):
    # 03:00 UTC on Monday 2001-06-11 is before Monday 00:00 US/Eastern (04:00 UTC)
    t = tables(spark, debtors=[debtor("1")], invoices=[invoice("i1", "1", 100, "2001-06-11 03:00:00")])
    weekly = ex.model_open_volume(t, AS_OF, ex.WEEK, d("2001-06-11"), d("2001-06-11"), lm.DEFAULT_POLICY)
    assert rows(weekly, "tick_date") == [(d("2001-06-11"),)]
    daily = ex.daily_open_volume(t.invoices, d("2001-06-11"), d("2001-06-11"))
    assert daily.count() == 0


def test_lifetime_ticks_keep_time_of_day(spark):
    t = tables(spark, debtors=[debtor("a", created="2001-06-10 15:00:00"), debtor("b", created="2001-06-14 00:00:00"),
                               debtor("c", created="2001-06-10 00:00:00")])
    out = {r.id: (r.first_tick, r.last_tick) for r in ex.lifetime_ticks(t.debtors, AS_OF).collect()}
    assert out == {"a": (d("2001-06-10"), d("2001-06-12")), "c": (d("2001-06-10"), d("2001-06-13"))}


def test_lifetime_open_volume_uses_debtor_time_of_day(spark):
    # ticks at 15:00; approved 14:00 on Jun 11 is open from the Jun 11 tick
    t = tables(spark, debtors=[debtor("a", created="2001-06-10 15:00:00")],
               invoices=[invoice("i1", "a", 700, "2001-06-11 14:00:00", "2001-06-12 16:00:00")])
    out = ex.open_volume_lifetime_for(t, t.debtors.select("id", "created_at"), AS_OF)
    assert rows(out, "snapshot_date", "approved_amount") == [(d("2001-06-11"), 7.0), (d("2001-06-12"), 7.0)]


# ---- limits in force ----------------------------------------------------

def test_same_day_limit_and_ties(spark):
    hist = [("1", 1000000, ts("2001-01-01 00:00:00")), ("1", 2000000, ts("2001-01-05 18:00:00")),
            ("2", 1000000, ts("2001-01-03 08:00:00")), ("2", 2000000, ts("2001-01-03 08:00:00")),
            ("3", None, ts("2001-01-01 00:00:00"))]
    t = tables(spark, history=hist)
    out = dict(((r.original_id, r.snapshot_date), r.debtor_limit)
               for r in ex.limit_history_trailing(t, d("2001-01-05"), days=4).collect())
    assert out[("1", d("2001-01-04"))] == 10000.0
    assert out[("1", d("2001-01-05"))] == 20000.0
    assert out[("2", d("2001-01-03"))] == 20000.0
    assert ("2", d("2001-01-02")) not in out
    assert not any(k[0] == "3" for k in out)


def test_limit_changes_per_debtor(spark):
    hist = [("1", 300, ts("2001-01-02 00:00:00")), ("1", 100, ts("2001-01-01 00:00:00")),
            ("2", 500, ts("2001-01-01 12:00:00")), ("1", 200, ts("2001-01-02 00:00:00"))]
    out = rows(ex.limit_changes(tables(spark, history=hist).debtors_history),
               "original_id", "debtor_limit", "previous_debtor_limit")
    assert out == [("1", 100, None), ("1", 200, 100), ("1", 300, 200), ("2", 500, None)]


# ---- scalars and calendars ----------------------------------------------

def test_whole_days_truncate(spark):
    df = spark.createDataFrame([(ts("2001-01-01 23:00:00"), ts("2001-01-03 01:00:00")),
                                (ts("2001-01-03 01:00:00"), ts("2001-01-01 23:00:00"))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [1, -1]


def test_month_gap_and_overlap(spark):
    spine = monthly_spine(d("2001-06-13"), 24)
    df = spark.createDataFrame([(ts("2001-01-01 12:00:00"),), (ts("2001-01-31 12:00:00"),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(snapshots_of_event("t", spine, 30, 2)).collect()]
    assert got == [[], [d("2001-02-01"), d("2001-03-01")]]


def test_to_date_period_covers_the_week_so_far(spark):
    spine = Spine(DAY, AS_OF, AS_OF)
    # (Jun 10 00:00, Jun 13 00:00]: the start is excluded, the end included
    df = spark.createDataFrame([(ts("2001-06-10 00:00:00"),), (ts("2001-06-10 00:00:01"),),
                                (ts("2001-06-13 00:00:00"),), (ts("2001-06-13 00:00:01"),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(snapshots_of_event("t", spine, 3)).collect()]
    assert got == [[], [AS_OF], [AS_OF], []]


# ---- limit model ----------------------------------------------------------

def _stats(spark, values, current=0.0):
    series = spark.createDataFrame(
        [("1", d("2001-01-01") + __import__("datetime").timedelta(days=7 * i), float(v)) for i, v in enumerate(values)],
        "id string, report_date date, approved_amount double")
    stats = lm.volume_statistics(series.withColumn(lm.RUN, F.lit(AS_OF))).withColumn(
        "current_approved_total", F.lit(current))
    return lm.statistical_limit(stats).collect()[0]


@pytest.mark.parametrize("values,limit", [
    ([10000, 20000, 30000], 35000.0),
    ([1000, 1000, 1000, 97000], 37000.0),
    ([4000, 5000, 6000], 10000.0),
    ([12345], 12345.0),
])
def test_statistical_limit_branches(spark, values, limit):
    r = _stats(spark, values)
    assert r.adjusted_broker_limit == pytest.approx(limit)


def test_high_cv_uses_median_and_iqr(spark):
    r = _stats(spark, [1000, 1000, 1000, 97000])
    assert r.cv == pytest.approx(1.92, abs=0.01)
    assert r.iqr == pytest.approx(24000.0)


def test_equality_is_not_over_the_model_limit(spark):
    assert _stats(spark, [12345], current=12345.0).exhausted == 0
    assert _stats(spark, [12345], current=12345.01).exhausted == 1


def _final(spark, adjusted, current, corrected=0, limit_cents=1000000):
    df = spark.createDataFrame([("1", "n", None, None, "A", float(current), float(adjusted), limit_cents, corrected)],
                               "id string, name string, mc string, dot string, rating string, "
                               "current_approved_total double, adjusted_broker_limit double, debtor_limit bigint, "
                               "correction_flag int")
    return lm.final_limits(df).collect()[0]


def test_final_rounding_uplift_and_unnatural(spark):
    assert _final(spark, 12345.0, 0).adjusted_broker_limit_2 == 13000
    up = spark.createDataFrame([("1", None, None, 23000.0, 20000.0)],
                               "id string, mc string, dot string, current_approved_total double, adjusted_broker_limit double")
    uplifted = lm.uplifted_limits(up.withColumn(lm.RUN, F.lit(AS_OF))).collect()[0]
    assert uplifted.adjusted_broker_limit == pytest.approx(24000.0) and uplifted.uplifted == 1
    assert _final(spark, 24000.0, 23000.0).adjusted_broker_limit_2 == 24000
    r = _final(spark, 24000.0, 30500.0)
    assert r.unnatural_flag and r.adjusted_broker_limit_2 == 31000
    assert _final(spark, 5000.0, 99999.0, corrected=1).adjusted_broker_limit_2 == 10000


def test_change_flag_means_unchanged(spark):
    assert _final(spark, 10000.0, 0, limit_cents=1000000).change is True
    assert _final(spark, 10000.0, 0, limit_cents=None).change is False


@pytest.mark.parametrize("paid,flag", [(500000, 1), (500001, 0)])
def test_new_debtor_correction(spark, paid, flag):
    t = tables(spark, debtors=[debtor("1", created="2001-03-01 00:00:00")],
               invoices=[invoice("i1", "1", paid, "2001-04-01 00:00:00", "2001-04-05 00:00:00")])
    weekly = spark.createDataFrame([(AS_OF, "1")], "run_date date, id string")
    assert lm.correction_flags(t, AS_OF, weekly).collect()[0].correction_flag == flag


def test_audit(spark):
    t = tables(spark, debtors=[debtor("1", limit=2000000), debtor("2", limit=1500000)],
               proposals=[("1", 20000, False), ("2", 30000, False), ("3", 1, False), ("2", 0, True)])
    out = rows(lm.audit_limits(t.limit_proposals, t.debtors), "id", "limit_audit")
    assert out == [("1", True), ("2", False)]


# ---- exhaustion monitor ---------------------------------------------------

def test_exhausted_debtors_rules(spark):
    t = tables(spark, debtors=[debtor("eq", limit=1000000, total=1000000), debtor("sentinel", limit=100, total=500),
                               debtor("zero", limit=0, total=0), debtor("under", limit=1000000, total=5),
                               debtor("blank", limit=10, total=20, status="active ")],
               brokers=[("eq", "MC1", "7"), ("eq", "MC1", "7"), ("eq", "MC2", "8")])
    out = rows(mo.exhausted_debtors(t), "id", "dot")
    assert out == [("eq", "7"), ("eq", "8"), ("zero", None)]
    util = {r.id: r.utilization_rate for r in mo.utilization_summary(t, AS_OF).collect()}
    assert util["zero"] is None


def _pairs(spark, flags):
    base = d("2001-01-01")
    vol, lim = [], []
    for i, f in enumerate(flags):
        day = base + __import__("datetime").timedelta(days=i)
        if f is None:
            continue
        vol.append(("1", day, 100 if f else 50))
        lim.append(("1", day, 100))
    v = spark.createDataFrame(vol, "id string, snapshot_date date, approved_cents bigint")
    lm_ = spark.createDataFrame(lim, "id string, snapshot_date date, limit_cents bigint")
    return mo.exhaustion_ageing(v, lm_).collect()[0].ageing


@pytest.mark.parametrize("oldest_first,ageing", [
    ([1, 0, 1, 1], 3),
    ([1, 0], 1),
    ([1, None, 1], 3),
])
def test_streak(spark, oldest_first, ageing):
    assert _pairs(spark, oldest_first) == ageing


def test_ageing_cohorts_and_bands(spark):
    sc = spark.createDataFrame([(str(i), a, lim) for i, (a, lim) in enumerate(
        [(1, 9999), (5, 10000), (10, 20000), (20, 100001), (None, 50000)])],
        "id string, ageing bigint, debtor_limit bigint")
    cohorts = [r.broker_count for r in mo.ageing_cohorts(sc).orderBy("sort_order").collect()]
    assert cohorts == [1, 2, 3, 1]
    exclusive = [r.broker_count for r in mo.ageing_cohorts_exclusive(sc).orderBy("sort_order").collect()]
    assert exclusive == [1, 1, 1, 1]
    bands = rows(mo.limit_cohorts(sc), "limit_cohort", "broker_count")
    assert bands == [("10k", 1), ("10k to 20k", 1), ("greater than 100k", 1)]


def test_breach_starts_and_episodes(spark):
    import datetime as dt
    daily = spark.createDataFrame(
        [("1", d("2001-01-01") + dt.timedelta(days=i), 1.0 if f else 0.0, 1.0)
         for i, f in enumerate([True, False, True, True, False, True])],
        "id string, snapshot_date date, approved_amount double, debtor_limit double")
    flagged = mo.flag_breaches(daily)
    assert flagged.agg(F.sum("breach_start")).collect()[0][0] == 2
    episodes = mo.exhaustion_episodes(flagged, d("2001-01-06"))
    assert rows(episodes, "start_date", "days", "open_at_end") == [
        (d("2001-01-01"), 1, False), (d("2001-01-03"), 2, False), (d("2001-01-06"), 1, True)]


def test_missing_limit_is_not_exceeded(spark):
    daily = spark.createDataFrame([("1", d("2001-01-01"), 5.0, None)],
                                  "id string, snapshot_date date, approved_amount double, debtor_limit double")
    assert mo.flag_breaches(daily).collect()[0].limit_exceed is False


def test_text_flags_are_case_sensitive(spark):
    upd = spark.createDataFrame([("i1", "Broker Limit Exceeded", "shredded"), ("i2", "held: broker limit exceeded", None),
                                 ("i2", "", "bypass ok"), ("i3", None, "")], schemas.INVOICE_UPDATES)
    out = rows(mo.invoice_flags(upd), "invoice_id", "limit_exceeded", "flagged_redd", "bypass_flag")
    assert out == [("i1", 0, 1, 0), ("i2", 1, 0, 1), ("i3", 0, 0, 0)]


def test_duplicate_broker_rows_do_not_double(spark):
    t = tables(spark, debtors=[debtor("1")], brokers=[("1", "MC1", "9"), ("1", "MC1", "9")],
               invoices=[invoice("i1", "1", 10000, "2001-05-01 00:00:00")])
    weekly = ex.open_volume_weekly_eastern(t, AS_OF)
    amounts = {r.approved_amount for r in weekly.collect()}
    assert amounts == {100.0} and weekly.select("report_date").distinct().count() == weekly.count()


# ---- period metrics -------------------------------------------------------

def test_open_in_point_truncates_per_invoice(spark):
    t = tables(spark, debtors=[debtor("1")],
               invoices=[invoice("i1", "1", 199, "2001-06-12 10:00:00"), invoice("i2", "1", 199, "2001-06-12 11:00:00")])
    wtd = pm.period_metrics(t, AS_OF, "week_to_date").collect()[0]
    assert wtd.open_invoices_in_point == 2 and wtd.invoice_approved == 2
    assert rows(ex.open_volume_trailing(t, AS_OF, days=0), "approved_amount") == [(3.98,)]


def test_week_to_date_keeps_idle_rows(spark):
    t = tables(spark, debtors=[debtor("1")], invoices=[invoice("i1", "1", 100, "2001-05-20 10:00:00")])
    wtd = pm.period_metrics(t, AS_OF, "week_to_date").collect()
    assert len(wtd) == 1 and wtd[0].invoice_approved == 0 and wtd[0].open_invoices_in_point == 1
    assert pm.period_metrics(t, AS_OF, "month_to_date").count() == 0


# ---- profile --------------------------------------------------------------

def test_cohort_window_edges(spark):
    import datetime as dt
    mondays = [d("2001-01-01") + dt.timedelta(days=7 * i) for i in range(20)]
    series = spark.createDataFrame([("1", m, 1.0) for m in mondays], "id string, snapshot_date date, v double")
    w = {r.cohort: (r.rows, r.label) for r in pr.cohort_windows(series, (12, "all")).collect()}
    assert w == {"12": (13, "last 13 weeks"), "all": (20, "all")}


@pytest.mark.parametrize("amounts,expect", [
    ([40, 30, 20, 10], (4, 90.0, 1, 2, 3, 25.0)),
    ([60, 40], (2, 100.0, 1, 1, 2, 50.0)),
])
def test_concentration(spark, amounts, expect):
    inv = [invoice(f"i{k}", "1", a * 100, "2001-06-01 00:00:00", client=f"c{k}") for k, a in enumerate(amounts)]
    t = tables(spark, invoices=inv)
    c = pr.client_concentration(pr.client_shares(t.invoices, (52,))).collect()[0]
    assert (c.client_count, c.top3_share_pct, c.clients_for_25, c.clients_for_50, c.clients_for_75,
            c.dollars_per_client) == pytest.approx(expect)


def test_sql_with_bound_parameters(spark):
    t = tables(spark, debtors=[debtor("1"), debtor("2")],
               invoices=[invoice("i1", "1", 100, "2001-06-01 00:00:00"), invoice("i2", "1", 250, "2001-06-02 00:00:00"),
                         invoice("i3", "2", 999, "2001-06-03 00:00:00")])
    df = t.sql(spark, "SELECT debtor_id, sum(approved_accounts_receivable_amount) AS cents FROM invoices "
                      "WHERE debtor_id = :debtor GROUP BY debtor_id", debtor="1")
    assert rows(df, "debtor_id", "cents") == [("1", 350)]


def test_limit_changes_across_and_within_days(spark):
    hist = spark.createDataFrame(
        [("a", 100, ts("2001-06-01 09:00:00")), ("a", 300, ts("2001-06-01 09:00:00")),
         ("a", 200, ts("2001-06-01 10:00:00")), ("a", 200, ts("2001-06-01 10:00:00")),
         ("a", None, ts("2001-06-02 10:00:00")), ("a", 50, ts("2001-06-05 08:00:00")),
         ("b", 70, ts("2001-06-05 07:00:00"))],
        schemas.DEBTORS_HISTORY)
    got = sorted(rows(ex.limit_changes(hist), "original_id", "created_at", "debtor_limit", "previous_debtor_limit"))
    assert got == [
        ("a", ts("2001-06-01 09:00:00"), 100, None),
        ("a", ts("2001-06-01 09:00:00"), 300, 100),
        ("a", ts("2001-06-01 10:00:00"), 200, 300),
        ("a", ts("2001-06-05 08:00:00"), 50, 200),
        ("b", ts("2001-06-05 07:00:00"), 70, None),
    ]


def test_receivables_ageing_band_edges(spark):
    # as_of 2001-06-13 00:00: approved 2001-05-14 00:00 is 30 complete days old,
    # 2001-05-13 23:00 is 30 days and 1 hour (still 30), 2001-05-13 00:00 is 31.
    t = tables(spark, debtors=[debtor("1")], invoices=[
        invoice("i1", "1", 100, "2001-05-14 00:00:00"),
        invoice("i2", "1", 200, "2001-05-13 23:00:00"),
        invoice("i3", "1", 400, "2001-05-13 00:00:00"),
        invoice("i4", "1", None, "2001-01-01 00:00:00"),
        invoice("i5", "1", 800, "2001-01-01 00:00:00", paid="2001-06-12 00:00:00"),
        invoice("i6", "1", 1600, "2001-06-13 00:00:00"),
    ])
    r = mo.receivables_ageing(t, AS_OF).collect()[0]
    assert (r.open_invoices, r.open_dollars) == (4, 7.0)
    assert (r.dollars_0_30, r.dollars_31_60, r.dollars_61_90, r.dollars_over_90) == (3.0, 4.0, 0.0, 0.0)


def test_lookup_of_debtors(spark):
    t = tables(spark, debtors=[debtor("1", name="Twin"), debtor("2", name="Twin"), debtor("3", name="Other")],
               brokers=[("1", "m1", "d1"), ("3", "m3", "d1")])
    assert rows(mo.resolve_debtor(t), "id") == []
    assert rows(mo.resolve_debtor(t, name="twin"), "id") == []
    assert sorted(rows(mo.resolve_debtor(t, name="Twin", id="3"), "id", "dot")) == [("1", "d1"), ("2", None)]
    assert sorted(rows(mo.resolve_debtor(t, dot="d1", id="2"), "id")) == [("1",), ("3",)]
    assert rows(mo.resolve_debtor(t, id="2"), "name") == [("Twin",)]


def test_partial_month_of_an_idle_debtor_and_all_periods(spark):
    # Debtor 1 had its only activity in March; nothing happened in June.
    t = tables(spark, debtors=[debtor("1")], invoices=[invoice("i1", "1", 50000, "2001-03-10 10:00:00")])
    dense = pm.densify(t, AS_OF, "monthly")
    partial = dense.where("is_partial").collect()
    assert [(r.id, r.snapshot_date, r.invoice_approved, r.open_invoices_in_point) for r in partial] == [("1", AS_OF, 0, 500)]
    report = pr.trend_report(pm.period_metrics(t, AS_OF, "monthly"), dense, count=0)
    closed = dense.where("NOT is_partial").count()
    assert len([c for c in report.columns if c.startswith("t")]) == closed > 5
    approved = report.where("metric = 'invoice_approved_dollars'").first()
    assert [approved[c] for c in ("t0", "t-1", "t-2", "t-3")] == [0.0, 0.0, 500.0, 0.0]


# ---- joins of daily series ------------------------------------------------

def _broadcast_by_day(df):
    """The joins by day for which all of one side is sent to every executor."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [x for x in plan.splitlines() if "BroadcastHashJoin [" in x and "snapshot_date" in x]


def test_ageing_sends_no_daily_series_through_the_driver(spark):
    days = spark.range(1).select(
        F.lit("1").alias("id"), F.explode(F.sequence(F.lit(d("2001-01-01")), F.lit(d("2001-01-04")))).alias("snapshot_date"),
        F.lit(5).alias("approved_cents"), F.lit(5).alias("limit_cents"))
    found = mo.exhaustion_ageing(days, days)
    assert _broadcast_by_day(found) == []
    assert rows(found, "id", "ageing") == [("1", 5)]


def test_utilization_sends_no_daily_series_through_the_driver(spark, scratch):
    t = tables(spark, debtors=[debtor("1")], invoices=[invoice("i1", "1", 1000, "2001-06-10 00:00:00")],
               history=[("1", 2000, ts("2001-01-01 00:00:00"))])
    t.debtors_history.write.parquet(f"{scratch}/history")  # Spark knows the size of files
    found = mo.utilization_trend(replace(t, debtors_history=spark.read.parquet(f"{scratch}/history")), AS_OF)
    assert _broadcast_by_day(found) == []
    assert rows(found, "id", "peak_utilization_pct", "days") == [("1", 50.0, 3)]


# ---- memory of a task of the limit model ------------------------------------

def test_limit_statistics_keep_no_table_of_dates(spark):
    series = spark.createDataFrame([(AS_OF, "1", AS_OF, 5.0)], "run_date date, id string, report_date date, approved_amount double")
    plan = lm.volume_statistics(series)._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "Aggregate(keys=" in x and "report_date" in x]


def test_more_intervals_are_split_over_more_tasks(spark):
    assert ex._run_parts(spark.range(10), 13) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ex._run_parts(spark.range(10_000_000), 13) == 131


def test_weekly_statistics_of_several_runs_are_split_by_rows(spark, monkeypatch):
    monkeypatch.setattr(lm, "WEEKS_PER_TASK", 5)
    runs = [d("2001-03-05"), d("2001-03-12")]
    weekly = spark.range(400).select(
        F.element_at(F.array(*map(F.lit, runs)), (F.col("id") % 2 + 1).cast("int")).alias("run_date"),
        F.lit("m").alias("mc"), F.lit("d").alias("dot"), F.lit("n").alias("name"), F.lit("A").alias("rating"),
        F.lit(1.0).alias("current_approved_total"), F.lit(100).alias("debtor_limit"),
        F.col("id").cast("double").alias("approved_amount"), F.floor(F.col("id") / 8).cast("string").alias("id"))
    flags = weekly.select("run_date", "id", F.lit(0).alias("correction_flag")).distinct()
    found = lm.weekly_volume_statistics(None, runs, weekly, flags)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The series is split before it is joined, and not shuffled again.
    assert 0 < plan.index("SortMergeJoin") < plan.index(", 81), REPARTITION_BY_NUM")
    assert plan[: plan.index("SortMergeJoin")].count("Exchange") == 0
    assert {(r.run_date, r.id): r["mean"] for r in found.collect()} == {
        (runs[i % 2], str(i // 8)): 8 * (i // 8) + 3.0 + i % 2 for i in range(400)}
