"""Streaming versions of the monitor: invoice rows and status updates arrive
as streams (late, repeated, in any order) and the results stay current.

Each job is a Structured Streaming query with a checkpoint, so a restart
neither loses nor doubles rows: state (seen invoice ids, running sums) lives
in the state store, and results go to a `ChangelogTable` whose batches are
idempotent. Late rows need no cut-off: they update the key they belong to
whenever they arrive. `run_available` processes everything present and stops,
which suits scheduled runs; a long-running deployment uses a processing-time
trigger instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.functions.columns import AMOUNT, as_date, dollars, midnight, open_at
from creditlens.operators.exposure import ACTIVE
from creditlens.operators.monitor import BLOCKED_LIMIT_CENTS, invoice_flags
from creditlens.sources.releases import path_exists
from creditlens.sources.schemas import INVOICE_UPDATES, INVOICES
from creditlens.streaming.changelog import ChangelogTable


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its result table."""

    checkpoint: str
    sink: str

    @classmethod
    def under(cls, root: str) -> "StreamRun":
        return cls(f"{root}/checkpoint", f"{root}/result")


def _start(df: DataFrame, run: StreamRun, on_batch, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint).foreachBatch(on_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_available(query: StreamingQuery) -> None:
    """Process all available input, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- invoice flags -------------------------------------------------------

FLAGS_SCHEMA = "invoice_id string, limit_exceeded int, flagged_redd int, bypass_flag int"


def start_invoice_flags(updates: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Per-invoice breach flags from a stream of status updates. Flags are a
    running max, so once 1 they stay 1."""
    table = ChangelogTable(run.sink, ["invoice_id"])
    return _start(invoice_flags(updates), run, table.write_batch, available_now)


def invoice_flags_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    return ChangelogTable(run.sink, ["invoice_id"]).read_latest(spark, FLAGS_SCHEMA)


# ---- open volume ---------------------------------------------------------

OPEN_SCHEMA = "debtor_id string, _cents bigint, open_invoices bigint"


def open_volume_stream(invoices: DataFrame, as_of) -> DataFrame:
    """Running open cents and count per debtor at as_of midnight; each
    invoice id counts once however often or late it arrives (the seen ids
    are kept in the state store)."""
    tick = midnight(as_date(as_of))
    distinct_open = invoices.where(open_at(tick)).select("id", "debtor_id", AMOUNT).dropDuplicates(["id"])
    return distinct_open.groupBy("debtor_id").agg(
        F.sum(AMOUNT).alias("_cents"), F.count("id").alias("open_invoices"))


def start_open_volume(invoices: DataFrame, as_of, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    table = ChangelogTable(run.sink, ["debtor_id"])
    return _start(open_volume_stream(invoices, as_of), run, table.write_batch, available_now)


def open_volume_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    t = ChangelogTable(run.sink, ["debtor_id"]).read_latest(spark, OPEN_SCHEMA)
    return t.select("debtor_id", dollars("_cents").alias("open_dollars"), "open_invoices")


# ---- daily activity ------------------------------------------------------

ACTIVITY_SCHEMA = ("debtor_id string, activity_date date, approved bigint, _ac bigint, paid bigint, _pc bigint")


def daily_activity_stream(invoices: DataFrame) -> DataFrame:
    """Approvals and payments per debtor and calendar date of the event;
    a late row updates its own date."""
    distinct = invoices.select("id", "debtor_id", AMOUNT, "approved_date", "paid_date").dropDuplicates(["id"])
    ev = distinct.select(
        "id", "debtor_id", AMOUNT,
        F.explode(F.array(
            F.struct(F.to_date("approved_date").alias("d"), F.lit(True).alias("a")),
            F.struct(F.to_date("paid_date").alias("d"), F.lit(False).alias("a")),
        )).alias("_e"),
    ).where(F.col("_e.d").isNotNull())
    a, p = F.col("_e.a"), ~F.col("_e.a")
    return ev.groupBy("debtor_id", F.col("_e.d").alias("activity_date")).agg(
        F.count(F.when(a, F.col("id"))).alias("approved"),
        F.sum(F.when(a, F.col(AMOUNT))).alias("_ac"),
        F.count(F.when(p, F.col("id"))).alias("paid"),
        F.sum(F.when(p, F.col(AMOUNT))).alias("_pc"),
    )


def start_daily_activity(invoices: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    table = ChangelogTable(run.sink, ["debtor_id", "activity_date"])
    return _start(daily_activity_stream(invoices), run, table.write_batch, available_now)


def daily_activity_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    t = ChangelogTable(run.sink, ["debtor_id", "activity_date"]).read_latest(spark, ACTIVITY_SCHEMA)
    return t.select(
        "debtor_id", "activity_date", "approved",
        F.when(F.col("approved") > 0, dollars("_ac")).otherwise(F.lit(0.0)).alias("approved_dollars"),
        "paid",
        F.when(F.col("paid") > 0, dollars("_pc")).otherwise(F.lit(0.0)).alias("paid_dollars"),
    )


# ---- exhaustion alerts ---------------------------------------------------

ALERT_SCHEMA = "id string, open_dollars double, limit_dollars double, excess double"


def monitored_limits(debtors: DataFrame) -> DataFrame:
    """Active debtors with a real limit (not NULL, not the blocked sentinel)."""
    return debtors.where(
        (F.col("status") == F.lit(ACTIVE)) & F.col("debtor_limit").isNotNull()
        & (F.col("debtor_limit") != F.lit(BLOCKED_LIMIT_CENTS))
    ).select("id", dollars("debtor_limit").alias("limit_dollars"))


def _alerts(totals: DataFrame, limits: DataFrame) -> DataFrame:
    t = totals.select(F.col("debtor_id").alias("id"), dollars("_cents").alias("open_dollars"))
    return t.join(limits, "id").where(F.col("open_dollars") >= F.col("limit_dollars")).select(
        "id", "open_dollars", "limit_dollars", (F.col("open_dollars") - F.col("limit_dollars")).alias("excess"))


def start_exhaustion_alerts(invoices: DataFrame, debtors: DataFrame, as_of, run: StreamRun,
                            available_now: bool = True) -> StreamingQuery:
    """Open volume per debtor from the invoice stream, compared in every
    micro-batch with the (static) limits. A debtor's alert is emitted once,
    into `<sink>/alerts`, the first time its volume reaches the limit;
    running totals go to `<sink>/totals`."""
    totals = ChangelogTable(f"{run.sink}/totals", ["debtor_id"])
    alerts = ChangelogTable(f"{run.sink}/alerts", ["id"])
    limits = monitored_limits(debtors)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        totals.write_batch(batch, batch_id)
        spark = batch.sparkSession
        # Read back, since a second use of the batch would run its aggregation again.
        changed = totals.read_all(spark, OPEN_SCHEMA).where(F.col("batch_id") == batch_id)
        fresh = _alerts(changed, limits)
        if path_exists(spark, alerts.path):
            before = alerts.read_all(spark, ALERT_SCHEMA).where(F.col("batch_id") < batch_id).select("id")
            fresh = fresh.join(before, "id", "left_anti")
        alerts.write_batch(fresh, batch_id)

    return _start(open_volume_stream(invoices, as_of), run, on_batch, available_now)


def exhaustion_alerts_result(spark: SparkSession, debtors: DataFrame, run: StreamRun) -> DataFrame:
    """Debtors whose final streamed open volume is at or over the limit."""
    totals = ChangelogTable(f"{run.sink}/totals", ["debtor_id"]).read_latest(spark, OPEN_SCHEMA)
    return _alerts(totals, monitored_limits(debtors))


def emitted_alerts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Every alert as first emitted, with the batch that raised it."""
    return ChangelogTable(f"{run.sink}/alerts", ["id"]).read_all(spark, ALERT_SCHEMA)


SCHEMAS = {"invoices": INVOICES, "invoice_updates": INVOICE_UPDATES}
