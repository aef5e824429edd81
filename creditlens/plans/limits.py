"""Entry points of the limit-model queries: (spark, tables_path) -> DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from creditlens.config import DEFAULT_AS_OF
from creditlens.operators import exposure as ex
from creditlens.operators import limits as lm
from creditlens.plans import jobs
from creditlens.plans.common import load
from creditlens.sources.reports import new_run_dir
from creditlens.sources.schemas import LIMIT_PROPOSALS


def _single(df: DataFrame) -> DataFrame:
    """A single model run: the run-date key is the as-of date, so drop it."""
    return df.drop(lm.RUN)


def _stages(t, as_of):
    weekly = ex.open_volume_weekly_runs(t, [as_of])
    flags = lm.correction_flags(t, as_of, weekly)
    wstats = lm.weekly_volume_statistics(t, as_of, weekly, flags)
    fp = lm.first_pass_limits(wstats)
    return weekly, flags, wstats, fp


def recently_onboarded(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active debtors onboarded within the last year."""
    return _single(lm.recently_onboarded(load(spark, tables_path), as_of))


def recent_first_invoice(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Debtors whose first approved invoice falls in the last year."""
    return _single(lm.recent_first_invoice(load(spark, tables_path), as_of))


def paid_volume_l365(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count and cents of paid invoices created in the last year."""
    return _single(lm.paid_volume(load(spark, tables_path), as_of))


def correction_flags(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New debtors with little paid history, held at the corrected limit."""
    t = load(spark, tables_path)
    return _single(lm.correction_flags(t, as_of, ex.open_volume_weekly_runs(t, [as_of])))


def weekly_volume_statistics(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Statistics of each uncorrected debtor's weekly open volume."""
    return _single(_stages(load(spark, tables_path), as_of)[2])


def first_pass_limits(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Statistical limit from a year of weekly balances."""
    return _single(_stages(load(spark, tables_path), as_of)[3])


def second_pass_limits(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refit on the last 31 daily balances for debtors over the first pass."""
    t = load(spark, tables_path)
    return _single(lm.second_pass_limits(t, as_of, _stages(t, as_of)[3]))


def uplifted_limits(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refit limits raised by a fifth where still exceeded."""
    t = load(spark, tables_path)
    return _single(lm.uplifted_limits(lm.second_pass_limits(t, as_of, _stages(t, as_of)[3])))


def consolidated_limits(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One modelled limit per debtor registration."""
    t = load(spark, tables_path)
    weekly, flags, _, fp = _stages(t, as_of)
    up = lm.uplifted_limits(lm.second_pass_limits(t, as_of, fp))
    return _single(lm.consolidated_limits(weekly, flags, fp, up))


def recommend_limits(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF,
                     run_path: str | None = None) -> DataFrame:
    """The whole model with final rounded limits, saved as a table for later
    audit (under the shared folder unless `run_path` is given)."""
    path = run_path or f"{new_run_dir(spark, 'model_runs')}/run"
    return jobs.save_model_run(load(spark, tables_path), as_of, path)


def limit_change_set(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Debtors whose recommended limit differs from the live one."""
    return lm.limit_change_set(lm.recommend_limits(load(spark, tables_path), as_of))


def _saved_run(spark: SparkSession, tables_path: str) -> DataFrame:
    return spark.read.schema(LIMIT_PROPOSALS).parquet(f"{tables_path.rstrip('/')}/limit_proposals.parquet")


def audit_limits(spark: SparkSession, tables_path: str) -> DataFrame:
    """Whether each change proposed in the saved run is now the live limit."""
    return lm.audit_limits(_saved_run(spark, tables_path), load(spark, tables_path).debtors)


def audit_summary(spark: SparkSession, tables_path: str) -> DataFrame:
    """Applied and unapplied counts of the audit."""
    return lm.audit_summary(audit_limits(spark, tables_path))


def limit_backtest(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The model replayed at each of the last thirteen Mondays."""
    return lm.limit_backtest(load(spark, tables_path), as_of)


def limit_backtest_outcomes(spark: SparkSession, tables_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many debtors reached the recommended and the live limit within 30 days
    of each replayed run."""
    t = load(spark, tables_path)
    return lm.limit_backtest_outcomes(t, as_of, lm.limit_backtest(t, as_of))


def apply_limit_changes(spark: SparkSession, tables_path: str, applied_at: str = "2026-06-11 00:00:00",
                        out_root: str | None = None) -> DataFrame:
    """Apply the pending changes of the saved run to new debtor and history tables."""
    root = out_root or new_run_dir(spark, "limit_changes")
    return jobs.apply_limit_changes(load(spark, tables_path), _saved_run(spark, tables_path),
                                    dt.datetime.fromisoformat(applied_at), root)
