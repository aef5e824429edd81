"""Late-payment risks: certain cases, no look ahead, and how well they rank and
match what happened on dates the model has not seen."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import d, invoice, tables
from creditlens.operators.risk import late_payment_risk, payment_hazards
from creditlens.plans.common import load
from helpers import tables_dir


def test_certain_cases_and_odd_rows(spark):
    rows = [invoice("old", "1", 100, "2001-01-01 00:00:00"), invoice("edge", "1", None, "2001-04-11 00:00:00"),
            invoice("new", "2", 250, "2001-06-09 23:00:00"), invoice("new", "2", 250, "2001-06-09 23:00:00"),
            invoice("paid", "1", 5, "2001-05-01 00:00:00", "2001-05-03 00:00:00"), invoice("before", "1", 5, "2001-05-09 00:00:00", "2001-05-03 00:00:00"),
            invoice("later", "1", 5, "2001-05-01 00:00:00", "2001-06-10 00:00:00"), invoice("never", "1", 5, None)]
    found = {r.id: r for r in late_payment_risk(tables(spark, invoices=rows), d("2001-06-10")).collect()}
    assert found.keys() == {"old", "edge", "new", "later"}
    assert found["old"].late_risk == 1 and found["edge"].age_days == 60 and found["edge"].late_risk == pytest.approx(1)
    assert found["new"].amount == 2.5 and 0 < found["new"].late_risk < 1 and found["edge"].amount is None
    unpaid = tables(spark, invoices=[invoice("a", "1", 1, "2001-06-01 00:00:00")])
    assert [r.late_risk for r in late_payment_risk(unpaid, d("2001-06-10")).collect()] == [1]
    assert late_payment_risk(tables(spark), d("2001-06-10")).count() == 0


def test_rates_equal_a_plain_fit(spark):
    rng = np.random.default_rng(6)
    ages = np.concatenate([rng.exponential(4, 300), rng.exponential(12, 200)])
    rows = pd.DataFrame({"debtor_id": ["fast"] * 300 + ["slow"] * 200, "age": ages, "paid": rng.random(500) < 0.8})
    paces, hazards = payment_hazards(spark.createDataFrame(rows), 10)
    pace = dict.fromkeys(["fast", "slow"], 1.0)
    for _ in range(5):
        plain = [((rows.age // 1 == j) & rows.paid).sum() / (np.clip(rows.age - j, 0, 1) * rows.debtor_id.map(pace)).sum() for j in range(11)]
        for name in pace:
            own = rows[rows.debtor_id == name]
            expected = sum(np.clip(own.age - j, 0, 1).sum() * plain[j] for j in range(11))
            pace[name] = ((own.paid & (own.age < 11)).sum() + 3) / (expected + 3)
    assert hazards == pytest.approx(plain)
    assert {r.debtor_id: r.pace for r in paces.collect()} == pytest.approx(pace) and pace["fast"] > pace["slow"]


def outranks(score, late):
    ranks = pd.Series(score).rank().to_numpy()
    return (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / (late.sum() * (~late).sum())


@pytest.mark.parametrize("as_of", [dt.date(2025, 4, 1), dt.date(2026, 4, 5)])
def test_held_out_dates(spark, as_of):
    t = load(spark, tables_dir("sf0.1"))
    risks = late_payment_risk(t, as_of).where("age_days <= 60")
    outcome = t.invoices.select("id", (F.col("paid_date").isNull() | (F.timestamp_diff("DAY", F.col("approved_date"), F.col("paid_date")) > 60)).alias("late")).distinct()
    found = risks.join(outcome, "id").toPandas()
    late = found.late.to_numpy(bool)
    assert len(found) >= 1000
    assert outranks(found.late_risk, late) >= max(0.75, outranks(found.age_days, late) + 0.02)
    assert abs(found.late_risk.mean() - late.mean()) <= 0.05


def test_later_payments_change_nothing(spark):
    t = load(spark, tables_dir("sf0.001"))
    as_of = dt.date(2026, 2, 1)
    before = {r.id: r.late_risk for r in late_payment_risk(t, as_of).collect()}
    start = F.lit("2026-02-01").cast("timestamp_ntz")
    t.invoices = t.invoices.where(F.col("approved_date") < start).withColumn("paid_date", F.when(F.col("paid_date") < start, F.col("paid_date")))
    assert {r.id: r.late_risk for r in late_payment_risk(t, as_of).collect()} == pytest.approx(before)
