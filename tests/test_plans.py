"""Plan properties: no Python in the hot path, no unbounded products,
filters and column pruning reach the invoice scan; the interval sweep equals
the naive pairing of every invoice with every date."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from creditlens.config import DEFAULT_AS_OF
from creditlens.operators import exposure as ex
from creditlens.operators import limits as lm
from creditlens.operators import monitor as mo
from creditlens.operators import periods as pm
from creditlens.plans.common import load
from creditlens.sources import schemas
from helpers import tables_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda t: ex.open_volume_trailing(t, DEFAULT_AS_OF),
    lambda t: mo.debtor_scorecard(t, DEFAULT_AS_OF),
    lambda t: pm.period_metrics(t, DEFAULT_AS_OF, "monthly"),
    lambda t: lm.recommend_limits(t, DEFAULT_AS_OF, materialize=False),
])
def test_no_python_and_no_cartesian(spark, build):
    plan = _plan(build(load(spark, tables_dir("sf0.001"))))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_invoice_scan_is_pruned_and_filtered(spark):
    df = ex.open_volume_trailing(load(spark, tables_dir("sf0.001")), DEFAULT_AS_OF)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "invoices" in line][0]
    assert "LessThan(approved_date" in scan
    assert "client_id" not in scan and "debtor_selected_name" not in scan


def test_chosen_debtors_reach_the_invoice_scan(spark):
    t = load(spark, tables_dir("sf0.001"))
    for df in (ex.open_volume_trailing(t, DEFAULT_AS_OF, ids=["some-id"]), mo.exposure_vs_limit(t, DEFAULT_AS_OF, ids="some-id")):
        scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "invoices" in line][0]
        assert "EqualTo(debtor_id,some-id)" in scan or "In(debtor_id" in scan


def test_sweep_equals_naive_pairing(spark):
    rng = random.Random(7)
    base = dt.datetime(2001, 1, 1)
    rows = []
    for i in range(300):
        a = base + dt.timedelta(hours=rng.randint(0, 24 * 40))
        p = a + dt.timedelta(hours=rng.randint(-30, 24 * 20)) if rng.random() < 0.8 else None
        amt = None if rng.random() < 0.05 else rng.randint(-50, 5000)
        rows.append((f"i{i}", f"d{rng.randint(0, 6)}", "c", "n", amt, a, a if rng.random() < 0.9 else None, p))
    inv = spark.createDataFrame(rows, schemas.INVOICES)
    lo, hi = dt.date(2001, 1, 5), dt.date(2001, 2, 5)
    got = {(r.debtor_id, r.snapshot_date): (r.open_count, r.open_amount)
           for r in ex.daily_open_volume(inv, lo, hi).collect()}
    want = {}
    day = lo
    while day <= hi:
        tick = dt.datetime.combine(day, dt.time())
        for _, deb, _, _, amt, _, appr, paid in rows:
            if appr is not None and appr < tick and (paid is None or paid >= tick):
                c, s = want.get((deb, day), (0, None))
                want[(deb, day)] = (c + 1, s if amt is None else (s or 0) + amt)
        day += dt.timedelta(days=1)
    assert got == want


def test_backtest_equals_independent_runs(spark):
    # The run-keyed replay must give each run exactly what a separate model
    # run at that date gives, on the tables with nulls and repeated keys.
    from creditlens.functions.calendar import mondays_before
    from helpers import compare_rows

    t = load(spark, tables_dir("odd"))
    cols = ["run_date", "id", "mc", "dot", "adjusted_broker_limit_2", "unnatural_flag", "correction_flag"]
    got = [tuple(r) for r in lm.limit_backtest(t, DEFAULT_AS_OF, weeks=3).select(*cols).collect()]
    want = []
    for r in mondays_before(DEFAULT_AS_OF, 3):
        one = lm.recommend_limits(t, r, materialize=False)
        want += [tuple(x) for x in one.select(*cols).collect()]
    assert len({row[0] for row in want}) == 3
    problems = compare_rows(cols, got, want)
    assert not problems, "\n".join(problems)
