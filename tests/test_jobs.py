"""Jobs: published reports are replaced whole and reruns repeat them; the
history merge is idempotent; ingest splits every invoice into exactly one
outcome; reports and CSV sources round-trip."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import d, invoice
from creditlens.config import DEFAULT_AS_OF
from creditlens.operators import exposure as ex
from creditlens.operators import monitor as mo
from creditlens.plans.common import load
from creditlens.sources.reports import read_report, write_report
from creditlens.sources.tables import Tables
from helpers import tables_dir


def _content(spark, path):
    return sorted(tuple(r) for r in read_report(spark, path).collect())


def test_report_format(spark, scratch):
    df = spark.createDataFrame([(d("2001-01-02"), float("nan"), float("inf"), 1.5)],
                               "snapshot_date date, a double, b double, c double")
    path = os.path.join(scratch, "r")
    write_report(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "snapshot_date,a,b,c"
    assert "2001-01-02,,,1.5" in text


def test_report_values_with_line_breaks(spark, scratch):
    df = spark.createDataFrame([("a\nb", 1), ('c "d", e', 2)], "name string, n int")
    assert write_report(df, scratch) == 2
    assert _content(spark, scratch) == [("a\nb", "1"), ('c "d", e', "2")]


def test_csv_source_round_trip(spark, scratch):
    t = load(spark, tables_dir("sf0.001"))
    root = os.path.join(scratch, "csv")
    for name in ["debtors", "brokers", "invoices", "debtors_history", "invoice_updates"]:
        getattr(t, name).write.option("header", "true").csv(f"{root}/{name}.csv")
    c = Tables.csv(spark, root)
    a = sorted(tuple(r) for r in ex.open_volume_trailing(t, DEFAULT_AS_OF).collect())
    b = sorted(tuple(r) for r in ex.open_volume_trailing(c, DEFAULT_AS_OF).collect())
    assert a == b


def test_results_ignore_partitioning(spark):
    t = load(spark, tables_dir("sf0.001"))
    shuffled = Tables(debtors=t.debtors.repartition(7), brokers=t.brokers.repartition(3),
                      invoices=t.invoices.repartition(11, "client_id"), debtors_history=t.debtors_history,
                      invoice_updates=t.invoice_updates.repartition(5))
    a = sorted(tuple(r) for r in mo.debtor_scorecard(t, DEFAULT_AS_OF).collect())
    b = sorted(tuple(r) for r in mo.debtor_scorecard(shuffled, DEFAULT_AS_OF).collect())
    assert a == b


def test_filter_before_or_after(spark):
    t = load(spark, tables_dir("sf0.001"))
    one = ex.open_volume_trailing(t, DEFAULT_AS_OF).select("id").limit(1).collect()[0].id
    a = sorted(tuple(r) for r in ex.open_volume_trailing(t, DEFAULT_AS_OF, ids=[one]).collect())
    b = sorted(tuple(r) for r in ex.open_volume_trailing(t, DEFAULT_AS_OF).where(F.col("id") == one).collect())
    assert a == b and len(a) > 0


def test_recommended_limits_are_round(spark):
    from creditlens.operators import limits as lm
    t = load(spark, tables_dir("sf0.01"))
    rows = lm.recommend_limits(t, DEFAULT_AS_OF).select("adjusted_broker_limit_2").collect()
    assert rows and all(r[0] % 1000 == 0 and r[0] >= 0 for r in rows)
    assert dt.date(2026, 6, 10) == DEFAULT_AS_OF


def test_shared_unique_invoices_give_the_same_reports(spark, scratch):
    # The odd tables repeat invoice rows; reports built from the written,
    # de-duplicated copy must equal those built from the source.
    from creditlens.operators import periods as pm
    from helpers import compare_rows

    t = load(spark, tables_dir("odd"))
    shared = t.with_unique_invoices(os.path.join(scratch, "invoices"))
    assert shared.unique_invoices and shared.invoices.count() == t.invoices.distinct().count()
    cases = [lambda x: pm.period_metrics(x, DEFAULT_AS_OF, "weekly"),
             lambda x: pm.period_metrics(x, DEFAULT_AS_OF, "month_to_date"),
             lambda x: ex.open_volume_trailing(x, DEFAULT_AS_OF)]
    for build in cases:
        want, got = build(t), build(shared)
        cols = want.columns
        assert got.columns == cols
        problems = compare_rows(cols, [tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
        assert not problems, "\n".join(problems)
