"""Model constants and reporting horizons.

Every number that shapes a result lives here, so a data team can see and
change it in one place. The defaults reproduce the production model.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# The as-of date the shipped tables are built around (a Wednesday).
DEFAULT_AS_OF = _dt.date(2026, 6, 10)

# Wall-clock zone of the limit model's snapshot ticks.
MODEL_TIMEZONE = "America/New_York"


@dataclass(frozen=True)
class LimitPolicy:
    """Parameters of the statistical credit-limit model (all money in dollars
    unless a name says cents)."""

    spread_multiplier: float = 1.5  # limit = centre + 1.5 * spread
    cv_threshold: float = 1.0  # below: mean/std branch; at or above: median/IQR branch
    floor_dollars: float = 10000.0  # modelled limits are raised to at least this
    uplift_factor: float = 1.2  # applied when the refit limit is still exceeded
    rounding_dollars: int = 1000  # final limits are rounded up to a multiple of this
    corrected_limit_dollars: int = 10000  # limit given to new debtors with little history
    new_debtor_days: int = 365  # onboarded / first invoice within this many days
    new_debtor_paid_cents: int = 500000  # at most this much paid keeps a debtor "new"
    weekly_lookback_days: int = 365  # Mondays in the first pass
    invoice_cutoff_days: int = 455  # only invoices approved since as_of - this count
    recent_days: int = 30  # daily ticks of the refit: as_of-30 .. as_of
    timezone: str = MODEL_TIMEZONE


DEFAULT_POLICY = LimitPolicy()


@dataclass(frozen=True)
class Horizons:
    """Look-back windows of the monitoring and period reports, in days."""

    trailing_days: int = 90  # 91 daily ticks: as_of-90 .. as_of
    breach_days: int = 30  # last-30-day flags and days to pay
    daily_snapshots: int = 60  # 61 daily snapshots
    daily_cutoff: int = 75
    weekly_cutoff: int = 455
    monthly_months: int = 24  # 25 month starts
    monthly_period: int = 30
    monthly_cutoff: int = 730
    week_to_date_cutoff: int = 35


DEFAULT_HORIZONS = Horizons()

# Text patterns of the invoice-update flags: case-sensitive substrings.
LIMIT_EXCEEDED_PATTERN = "broker limit exceeded"
RED_FLAG_PATTERN = "redd"
BYPASS_PATTERN = "bypass"


# Session settings for a large cluster (a few thousand cores, tens of TB of
# invoices). Adaptive execution re-plans each stage from measured sizes:
# it coalesces small shuffle partitions, turns a join into a broadcast only
# when the measured side is under the threshold, and splits skewed join
# partitions. The initial partition count is sized for the largest shuffle
# (the invoice dedupe); AQE coalesces it down for the small ones.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (seen invoice ids, running sums per debtor) grows with
    # the portfolio; RocksDB keeps it on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_settings(spark) -> None:
    """Apply CLUSTER_SETTINGS to a running session (SQL settings only)."""
    for k, v in CLUSTER_SETTINGS.items():
        spark.conf.set(k, v)
