"""Entry points of the period-metric and profile queries: (spark, tables_path) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.config import DEFAULT_AS_OF
from creditlens.functions.calendar import to_date
from creditlens.operators import approx as ap
from creditlens.operators import exposure as ex
from creditlens.operators import periods as pm
from creditlens.operators import profile as pr
from creditlens.operators.intervals import dedupe_by
from creditlens.plans.common import load

GRAIN_UNITS = {"daily": "days", "weekly": "weeks", "monthly": "months"}


def daily_metrics(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Period measures per active debtor for each of the last 61 days."""
    return pm.period_metrics(load(spark, tables_path), as_of, "daily")


def weekly_metrics(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Period measures per active debtor and Monday over the last year."""
    return pm.period_metrics(load(spark, tables_path), as_of, "weekly")


def monthly_metrics(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Period measures at the last 25 month starts over 30-day windows."""
    return pm.period_metrics(load(spark, tables_path), as_of, "monthly")


def week_to_date_metrics(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Period measures for the current week so far."""
    return pm.period_metrics(load(spark, tables_path), as_of, "week_to_date")


def month_to_date_metrics(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Period measures for the current month so far."""
    return pm.period_metrics(load(spark, tables_path), as_of, "month_to_date")


def unpaid_ageing(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean age in days of each debtor's approved, unpaid invoices."""
    return pm.unpaid_ageing(load(spark, tables_path).invoices, as_of)


def range_metrics(spark: SparkSession, tables_path: str, start=None, end=DEFAULT_AS_OF, step_days: int = 7) -> DataFrame:
    """Period measures on calendar dates over any range (default: the last
    year in weekly steps ending at as_of)."""
    import datetime as _dt

    e = to_date(end)
    s = to_date(start) if start is not None else e - _dt.timedelta(days=364)
    return pm.range_metrics(load(spark, tables_path), s, e, step_days)


def densified_period_metrics(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF,
                             grain: str = "weekly") -> DataFrame:
    """Gap-free chart series of the period measures plus the partial period."""
    return pm.densify(load(spark, tables_path), as_of, grain)


def rating_weekly_rollup(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly activity and open dollars summed by credit rating."""
    return pm.rating_weekly_rollup(pm.period_metrics(load(spark, tables_path), as_of, "weekly"))


def debtor_info(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Display name, years in business and lifetime approved dollars and count."""
    return pr.debtor_info(load(spark, tables_path).invoices, as_of)


def debtor_invoices(spark: SparkSession, tables_path: str, ids=None) -> DataFrame:
    """Approved invoices of chosen debtors (all by default) in dollars."""
    from pyspark.sql import functions as F

    from creditlens.functions.columns import AMOUNT, dollars

    t = load(spark, tables_path)
    inv = ex.of_debtors(t.invoices, ids).where(F.col("approved_date").isNotNull())
    return dedupe_by(inv.select(
        "id", "debtor_id", "client_id", "created_at", "approved_date", "paid_date", AMOUNT)).select(
        "id", "debtor_id", "client_id", "created_at", "approved_date", "paid_date", dollars(AMOUNT).alias("amount"))


def cohort_windows(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF, grain: str = "weekly",
                   cohorts=(52, 12)) -> DataFrame:
    """Bounds of each trailing window of each debtor's period series."""
    return pr.cohort_windows(pm.period_metrics(load(spark, tables_path), as_of, grain), cohorts)


def cohort_statistics(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF, grain: str = "weekly",
                      cohorts=(52, 12)) -> DataFrame:
    """Mean and deviation of six measures over each trailing window."""
    return pr.cohort_statistics(pm.period_metrics(load(spark, tables_path), as_of, grain), cohorts)


def client_shares(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF, cohorts=(52, 12)) -> DataFrame:
    """Clients of each debtor ranked by dollars in trailing windows."""
    return pr.client_shares(load(spark, tables_path).invoices, cohorts)


def client_concentration(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF, cohorts=(52, 12)) -> DataFrame:
    """Client concentration per debtor and trailing window."""
    return pr.client_concentration(pr.client_shares(load(spark, tables_path).invoices, cohorts))


def payment_trend(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF, grain: str = "weekly",
                  count: int = 5) -> DataFrame:
    """The last periods of five payment measures per debtor."""
    return pr.payment_trend(pm.densify(load(spark, tables_path), as_of, grain), count)


def dtp_trend(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF, grain: str = "weekly",
              count: int = 5) -> DataFrame:
    """The latest days-to-pay values per debtor."""
    return pr.dtp_trend(pm.period_metrics(load(spark, tables_path), as_of, grain), count)


def profile_report(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF, cohorts=(52, 12)) -> DataFrame:
    """One wide profile row per debtor."""
    t = load(spark, tables_path)
    return pr.profile_report(pm.period_metrics(t, as_of, "weekly"), t.invoices, as_of, cohorts)


def trend_report(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF, cohorts=(52, 12),
                 count: int = 5) -> DataFrame:
    """Cohort statistics beside the last periods of each payment measure."""
    t = load(spark, tables_path)
    return pr.trend_report(pm.period_metrics(t, as_of, "weekly"), pm.densify(t, as_of, "weekly"), cohorts, count)


def approx_weekly_client_counts(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct clients per debtor and week."""
    t = load(spark, tables_path)
    return ap.approx_weekly_client_counts(t, as_of, pm.period_metrics(t, as_of, "weekly"))


def approx_balance_quantiles(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate quartiles of each active debtor's weekly balance."""
    return ap.approx_balance_quantiles(ex.open_volume_weekly_eastern(load(spark, tables_path), as_of))


def approx_dtp_quantiles(spark: SparkSession, tables_path: str) -> DataFrame:
    """Approximate days-to-pay quantiles per month of payment."""
    return ap.approx_dtp_quantiles(load(spark, tables_path).invoices)


def payment_trend_recomputed(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF, step: str = "weekly",
                             count: int = 5) -> DataFrame:
    """Weekly or daily payment measures per debtor up to any date."""
    return pm.payment_trend_recomputed(load(spark, tables_path), as_of, step, count)
