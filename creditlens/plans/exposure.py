"""Entry points of the exposure-history queries: (spark, tables_path) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.config import DEFAULT_AS_OF
from creditlens.operators import exposure as ex
from creditlens.operators import limits as lm
from creditlens.operators import monitor as mo
from creditlens.plans.common import busiest_active_debtor, load, most_changed_debtor
from creditlens.sources.reports import new_run_dir


def open_volume_trailing(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily open volume of every active debtor on each of the last 91 days."""
    return ex.open_volume_trailing(load(spark, tables_path), as_of)


def open_volume_trailing_for_debtor(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF,
                                    debtor_id: str | None = None) -> DataFrame:
    """The 91-day open volume of one active debtor (default: the busiest)."""
    t = load(spark, tables_path)
    ids = [debtor_id] if debtor_id is not None else busiest_active_debtor(t)
    return ex.open_volume_trailing(t, as_of, ids=ids)


def open_volume_lifetime(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily open volume since onboarding of each exhausted debtor."""
    return mo.open_volume_lifetime(load(spark, tables_path), as_of).select("id", "snapshot_date", "approved_amount")


def limit_history_trailing(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Limit in force for every debtor with history on each of the last 91 days."""
    return ex.limit_history_trailing(load(spark, tables_path), as_of)


def limit_history_trailing_with_nulls(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF,
                                      debtor_id: str | None = None) -> DataFrame:
    """Every history row of one debtor effective on each of the last 91 days,
    unknown limits included (default debtor: the one with most changes)."""
    t = load(spark, tables_path)
    ids = [debtor_id] if debtor_id is not None else most_changed_debtor(t)
    return ex.limit_history_trailing_with_nulls(t, as_of, ids)


def limit_history_lifetime(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Limit in force on each date since onboarding of each exhausted debtor."""
    return mo.limit_history_lifetime(load(spark, tables_path), as_of).select("id", "snapshot_date", "debtor_limit")


def invoice_preview(spark: SparkSession, tables_path: str, n: int = 10) -> DataFrame:
    """The first n invoice rows by id (byte order), as stored: a quick look
    at the source. Spark keeps the n smallest per partition and merges them,
    so the preview never sorts the table."""
    return load(spark, tables_path).invoices.orderBy("id").limit(n)


def limit_changes(spark: SparkSession, tables_path: str) -> DataFrame:
    """Each limit change beside the limit it replaced."""
    return ex.limit_changes(load(spark, tables_path).debtors_history)


def latest_limit_per_debtor(spark: SparkSession, tables_path: str) -> DataFrame:
    """Newest history limit of each debtor beside its live limit."""
    return ex.latest_limit_per_debtor(load(spark, tables_path))


def open_volume_weekly_eastern(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Model input: open volume at each Monday midnight US/Eastern of the last year."""
    return ex.open_volume_weekly_eastern(load(spark, tables_path), as_of)


def open_volume_recent_daily(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Second-pass model input for debtors over their first-pass limit."""
    t = load(spark, tables_path)
    weekly = ex.open_volume_weekly_runs(t, [as_of])
    flags = lm.correction_flags(t, as_of, weekly)
    fp = lm.first_pass_limits(lm.weekly_volume_statistics(t, as_of, weekly, flags))
    over = fp.where(fp.current_approved_total > fp.adjusted_broker_limit).select(ex.RUN, "id")
    return ex.open_volume_recent_runs(t, [as_of], over).drop(ex.RUN)


def limit_change_uptake(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Peak open volume in the 30 days before and after each limit change."""
    return ex.limit_change_uptake(load(spark, tables_path), as_of)


def model_open_intervals(spark: SparkSession, tables_path: str, out_root: str | None = None) -> DataFrame:
    """Store when each debtor's invoices were open, for the limit model."""
    root = out_root or new_run_dir(spark, "open_intervals")
    return ex.store_open_intervals(load(spark, tables_path), f"{root}/intervals").open_intervals
