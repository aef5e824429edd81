"""Streaming jobs: rows arrive in several files, late and repeated, and the
query is stopped and restarted from its checkpoint; the final result equals
the batch computation over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from creditlens.config import DEFAULT_AS_OF
from creditlens.operators import monitor as mo
from creditlens.plans.common import load
from creditlens.sources.schemas import INVOICE_UPDATES, INVOICES
from creditlens.streaming import invoice_streams as st
from helpers import tables_dir


def _split(df, folder, parts):
    """Write `df` as several files: each part in its own write, so a file
    stream sees them as separate arrivals."""
    for i, p in enumerate(parts):
        df.where(p).coalesce(1).write.mode("append").parquet(folder)
        _ = i


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_open_volume_stream_restart_with_late_and_repeated_rows(spark, scratch):
    t = load(spark, tables_dir("sf0.001"))
    inv = t.invoices
    src = os.path.join(scratch, "src")
    run = st.StreamRun.under(os.path.join(scratch, "run"))
    h = F.abs(F.hash("id")) % 3
    # first arrival: two thirds of the rows
    _split(inv, src, [h == 0, h == 1])
    st.run_available(st.start_open_volume(st.read_stream(spark, src, INVOICES, 1), DEFAULT_AS_OF, run))
    # restart: the last third arrives late, together with repeats of earlier rows
    _split(inv, src, [h == 2, h == 0])
    st.run_available(st.start_open_volume(st.read_stream(spark, src, INVOICES, 1), DEFAULT_AS_OF, run))
    got = _sorted(st.open_volume_result(spark, run))
    tick = F.lit("2026-06-10").cast("date").cast("timestamp_ntz")
    batch = inv.distinct().where(F.col("approved_date").isNotNull() & (F.col("approved_date") < tick)
                                 & (F.col("paid_date").isNull() | (F.col("paid_date") >= tick)))
    want = _sorted(batch.groupBy("debtor_id").agg(
        (F.sum("approved_accounts_receivable_amount") / 100.0).alias("open_dollars"),
        F.countDistinct("id").alias("open_invoices")))
    assert got == want


def test_invoice_flag_stream_equals_batch(spark, scratch):
    t = load(spark, tables_dir("sf0.001"))
    src = os.path.join(scratch, "updates")
    run = st.StreamRun.under(os.path.join(scratch, "run"))
    h = F.abs(F.hash("invoice_id", "update_status")) % 2
    _split(t.invoice_updates, src, [h == 0])
    st.run_available(st.start_invoice_flags(st.read_stream(spark, src, INVOICE_UPDATES, 1), run))
    _split(t.invoice_updates, src, [h == 1, h == 0])
    st.run_available(st.start_invoice_flags(st.read_stream(spark, src, INVOICE_UPDATES, 1), run))
    assert _sorted(st.invoice_flags_result(spark, run)) == _sorted(mo.invoice_flags(t.invoice_updates))


def test_alerts_emitted_once(spark, scratch):
    t = load(spark, tables_dir("sf0.001"))
    src = os.path.join(scratch, "src")
    run = st.StreamRun.under(os.path.join(scratch, "run"))
    h = F.abs(F.hash("id")) % 2
    _split(t.invoices, src, [h == 0, h == 1, h == 0])
    st.run_available(st.start_exhaustion_alerts(st.read_stream(spark, src, INVOICES, 1), t.debtors, DEFAULT_AS_OF, run))
    emitted = st.emitted_alerts(spark, run)
    assert emitted.count() == emitted.select("id").distinct().count()
    final = {r.id for r in st.exhaustion_alerts_result(spark, t.debtors, run).collect()}
    assert final and final <= {r.id for r in emitted.collect()}
