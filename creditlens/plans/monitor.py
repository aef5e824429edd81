"""Entry points of the exhaustion-monitor queries: (spark, tables_path) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.config import DEFAULT_AS_OF
from creditlens.operators import companies as co
from creditlens.operators import limits as lm
from creditlens.operators import monitor as mo
from creditlens.operators import risk as ri
from creditlens.plans.common import load


def exhausted_debtors(spark: SparkSession, tables_path: str) -> DataFrame:
    """Active debtors at or over their limit, with registry number."""
    return mo.exhausted_debtors(load(spark, tables_path))


def debtor_position(spark: SparkSession, tables_path: str, ids=None) -> DataFrame:
    """Limit, stored open volume and registry number of debtors (all by default)."""
    return mo.debtor_position(load(spark, tables_path), ids)


def resolve_debtor(spark: SparkSession, tables_path: str, name: str | None = None, dot: str | None = None,
                   id: str | None = None) -> DataFrame:
    """Exact lookup by name, registry number or id, in this order. No
    parameter, or no match, gives no rows."""
    return mo.resolve_debtor(load(spark, tables_path), name, dot, id)


def exhaustion_count(spark: SparkSession, tables_path: str) -> DataFrame:
    """Headline number of distinct exhausted debtors."""
    return mo.exhaustion_count(mo.exhausted_debtors(load(spark, tables_path)))


def exhaustion_ageing(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest exhaustion streak length plus one, per exhausted debtor."""
    t = load(spark, tables_path)
    vol = mo.open_volume_lifetime(t, as_of)
    return mo.exhaustion_ageing(vol, mo.limit_history_lifetime(t, as_of, vol))


def invoice_flags(spark: SparkSession, tables_path: str) -> DataFrame:
    """Per-invoice breach, red-flag and bypass flags."""
    return mo.invoice_flags(load(spark, tables_path).invoice_updates)


def breach_invoices(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invoices of exhausted debtors with last-30-day flags and days to pay."""
    return mo.breach_invoices(load(spark, tables_path), as_of)


def breach_summary(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per exhausted debtor: last-30-day created, flagged, share and days to pay."""
    return mo.breach_summary(mo.breach_invoices(load(spark, tables_path), as_of))


def debtor_scorecard(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The per-debtor exhaustion scorecard."""
    return mo.debtor_scorecard(load(spark, tables_path), as_of)


def ageing_cohorts(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exhausted debtors per overlapping streak cohort."""
    return mo.ageing_cohorts(mo.debtor_scorecard(load(spark, tables_path), as_of))


def ageing_cohorts_exclusive(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exhausted debtors per non-overlapping streak bucket."""
    return mo.ageing_cohorts_exclusive(mo.debtor_scorecard(load(spark, tables_path), as_of))


def limit_cohorts(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exhausted debtors per limit band, largest band first."""
    return mo.limit_cohorts(mo.debtor_scorecard(load(spark, tables_path), as_of))


def exposure_vs_limit(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily balance beside the limit over 91 days with exceed and breach-start flags."""
    return mo.exposure_vs_limit(load(spark, tables_path), as_of)


def utilization_summary(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF, ids=None) -> DataFrame:
    """Utilization, excess, limit range and exhaustion count over 91 days."""
    return mo.utilization_summary(load(spark, tables_path), as_of, ids)


def exhaustion_episodes(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every run of consecutive exhausted days in the last 91 days."""
    return mo.exhaustion_episodes(mo.exposure_vs_limit(load(spark, tables_path), as_of), as_of)


def portfolio_daily_exposure(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Portfolio totals per day over 91 days."""
    return mo.portfolio_daily_exposure(mo.exposure_vs_limit(load(spark, tables_path), as_of), as_of)


def client_exposure(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open volume owed to each client at as_of."""
    return mo.client_exposure(load(spark, tables_path), as_of)


def flag_rate_weekly(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly share of new invoices flagged over the broker limit, per debtor."""
    return mo.flag_rate_weekly(load(spark, tables_path), as_of)


def limit_headroom(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live limit, modelled limit and 91-day peak balance per debtor."""
    t = load(spark, tables_path)
    return lm.limit_headroom(t, as_of, lm.recommend_limits(t, as_of))


def receivables_ageing(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open dollars per debtor by age band of approval (0-30, 31-60, 61-90, over 90 days)."""
    return mo.receivables_ageing(load(spark, tables_path), as_of)


def payment_delay_drift(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean days to pay over the last 30 days against the 90 days before, per debtor."""
    return mo.payment_delay_drift(load(spark, tables_path), as_of)


def client_cross_exposure(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per client: open dollars, and the part owed by exhausted debtors."""
    return mo.client_cross_exposure(load(spark, tables_path), as_of)


def utilization_trend(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly peak utilization of each active debtor's limit over the last year."""
    return mo.utilization_trend(load(spark, tables_path), as_of)


def client_payment_behaviour(spark: SparkSession, tables_path: str) -> DataFrame:
    """Invoices paid, days to pay and late payments per client across all debtors."""
    return mo.client_payment_behaviour(load(spark, tables_path).invoices)


def linked_debtor_exposure(spark: SparkSession, tables_path: str) -> DataFrame:
    """Joint open volume and largest limit of the accounts of one company."""
    return co.linked_debtor_exposure(load(spark, tables_path))


def misbooked_invoices(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invoices typed with another debtor's name than the one they are booked to."""
    return co.misbooked_invoices(load(spark, tables_path), as_of)


def late_payment_risk(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How likely each open invoice is to be paid more than 60 days after approval."""
    return ri.late_payment_risk(load(spark, tables_path), as_of)


def reconcile_open_volume(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored open volume of active debtors against their invoices."""
    return mo.reconcile_open_volume(load(spark, tables_path), as_of)
