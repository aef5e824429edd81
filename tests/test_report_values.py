"""Values of the debtor and client reports on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import d, debtor, invoice, tables, ts
from creditlens.operators import monitor as mo
from creditlens.operators import periods as pm
from creditlens.operators import profile as pr
from creditlens.sources.schemas import INVOICES
from creditlens.streaming import invoice_streams as st

AS_OF = d("2001-06-14")


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_breach_summary_counts_the_last_thirty_days(spark):
    invoices = [
        invoice("new", "1", 100, "2001-06-10", created="2001-06-10"),
        invoice("flagged", "1", 100, "2001-06-11", created="2001-06-10"),
        invoice("old", "1", 100, "2001-04-01", paid="2001-06-01", created="2001-04-01"),
        invoice("quick", "1", 100, "2001-06-02", paid="2001-06-05", created="2001-06-02"),
    ]
    updates = [("flagged", "broker limit exceeded", None), ("flagged", None, None), ("old", "broker limit exceeded", None)]
    t = tables(spark, debtors=[debtor("1", limit=20000, total=30000)], invoices=invoices + invoices[:2], updates=updates)
    row = mo.breach_summary(mo.breach_invoices(t, AS_OF)).first()
    assert (row.invoice_created_l30, row.invoice_flagged_l30, row.avg_dtp_l30) == (3, 1, (61 + 3) / 2)
    assert row.perc_invoices_flagged_l30 == pytest.approx(100 / 3)


def test_payment_delay_drift_compares_two_windows(spark):
    rows = [invoice("a", "1", 1, "2001-05-20", "2001-06-09"), invoice("b", "1", 1, "2001-05-01", "2001-06-10"),
            invoice("c", "1", 1, "2001-04-01", "2001-04-11"), invoice("d", "2", 1, "2001-04-01", "2001-04-11"),
            invoice("e", "3", 1, "2000-01-01", "2000-02-01"), invoice("f", "1", 1, "2001-06-01", None)]
    found = by(mo.payment_delay_drift(tables(spark, invoices=rows + rows[:1]), AS_OF), "debtor_id")
    assert tuple(found["1",]) == ("1", 2, 30.0, 1, 10.0, 20.0, True)
    assert tuple(found["2",]) == ("2", 0, None, 1, 10.0, None, False)
    assert len(found) == 2


def test_client_reports(spark):
    rows = [invoice("a", "1", 30000, "2001-06-01", client="x"), invoice("b", "2", 10000, "2001-06-01", client="x"),
            invoice("c", "2", 5000, "2001-06-01", client="y"),
            invoice("p", "1", 100, "2001-01-01", "2001-01-11", client="x"),
            invoice("q", "2", 100, "2001-01-01", "2001-03-12", client="x")]
    t = tables(spark, debtors=[debtor("1", limit=20000, total=30000), debtor("2", limit=900000, total=15000)],
               invoices=rows + rows[-1:])
    cross = by(mo.client_cross_exposure(t, AS_OF), "client_id")
    assert tuple(cross["x",]) == ("x", 400.0, 300.0, 75.0, 2, 1)
    assert tuple(cross["y",]) == ("y", 50.0, 0.0, 0.0, 1, 0)
    paid = mo.client_payment_behaviour(t.invoices).collect()
    assert [tuple(r) for r in paid] == [("x", 2, 40.0, 50.0, 2, 1)]


def test_utilization_trend_keeps_the_week_of_a_peak(spark):
    t = tables(spark, debtors=[debtor("1")], history=[("1", 40000, ts("2001-05-01"))],
               invoices=[invoice("a", "1", 50000, "2001-05-07 10:00:00", "2001-05-10 10:00:00")])
    weeks = [tuple(r) for r in mo.utilization_trend(t, AS_OF).where("peak_open_dollars > 0").collect()]
    assert weeks == [("1", d("2001-05-07"), 500.0, 125.0, 3, 3)]


def test_range_metrics_on_calendar_dates(spark):
    rows = [invoice("a", "1", 10050, "2001-06-01 23:00:00", "2001-06-08 01:00:00"),
            invoice("b", "1", 20000, "2001-06-05 10:00:00", client="c2"), invoice("z", None, 700, "2001-06-05 10:00:00")]
    found = by(pm.range_metrics(tables(spark, invoices=rows + rows[:1]), d("2001-06-01"), d("2001-06-10"), 4), "debtor_id", "snapshot_date")
    assert {day for _, day in found} == {d("2001-06-01"), d("2001-06-05"), d("2001-06-09")}
    first, second, third = (found["1", d(f"2001-06-{day}")] for day in ("01", "05", "09"))
    assert [x.invoice_approved for x in (first, second, third)] == [1, 1, 0]
    assert [x.invoice_paid for x in (first, second, third)] == [0, 0, 1]
    assert third.dtp == 7.0
    assert found[None, d("2001-06-05")].invoice_approved == 1


def test_profile_report_values(spark):
    days = [dt.date(2001, 4, 2) + dt.timedelta(7 * i) for i in range(10)]
    rows = [invoice(f"i{i}", "1", 10000 * (i + 1), f"{day} 10:00:00", client=f"c{i % 2}") for i, day in enumerate(days)]
    t = tables(spark, debtors=[debtor("1", created="2001-01-01 00:00:00")], invoices=rows + rows[:3])
    series = pm.period_metrics(t, AS_OF, "weekly")
    row = pr.profile_report(series, t.invoices, AS_OF, (52, 4)).first()
    assert (row.id, row.name, row.approved_dollars, row.approved_count) == ("1", "Debtor 1", 5500.0, 10)
    assert row.years_in_business == pytest.approx((AS_OF - days[0]).days / 365)
    # The statistics are those of the last weeks of the series, one value each.
    values = [r.invoice_approved_dollars for r in series.orderBy("snapshot_date").collect()]
    last = values[-5:]
    assert row["invoice_approved_dollars_4_mean"] == pytest.approx(sum(last) / len(last))
    assert row["52_client_count"] == 2


def test_daily_activity_of_late_and_repeated_rows(spark, scratch):
    early = [invoice("a", "1", 10000, "2001-06-01 10:00:00", "2001-06-03 10:00:00"), invoice("b", "1", 5000, "2001-06-03 09:00:00")]
    late = [early[0], invoice("c", "1", 2500, "2001-06-01 23:59:00"), invoice("n", "2", None, "2001-06-01 10:00:00")]
    run = st.StreamRun.under(f"{scratch}/run")
    for part in (early, late):
        spark.createDataFrame(part, INVOICES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        st.run_available(st.start_daily_activity(st.read_stream(spark, f"{scratch}/in", INVOICES, 1), run))
    found = {tuple(r) for r in st.daily_activity_result(spark, run).where(F.col("debtor_id") == "1").collect()}
    assert found == {("1", d("2001-06-01"), 2, 125.0, 0, 0.0), ("1", d("2001-06-03"), 1, 50.0, 1, 100.0)}
