"""Declared schemas of the source tables and the saved model run.

Money is integer cents (BIGINT) unless a column says dollars; timestamps are
TIMESTAMP_NTZ holding UTC wall time, so results never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()

DEBTORS = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name", _S),
        T.StructField("status", _S),
        T.StructField("rating", _S),
        T.StructField("debtor_limit", _L),
        T.StructField("approved_total", _L),
        T.StructField("created_at", _TS),
    ]
)

BROKERS = T.StructType(
    [
        T.StructField("debtor_id", _S),
        T.StructField("mc", _S),
        T.StructField("dot", _S),
    ]
)

INVOICES = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("debtor_id", _S),
        T.StructField("client_id", _S),
        T.StructField("debtor_selected_name", _S),
        T.StructField("approved_accounts_receivable_amount", _L),
        T.StructField("created_at", _TS),
        T.StructField("approved_date", _TS),
        T.StructField("paid_date", _TS),
    ]
)

DEBTORS_HISTORY = T.StructType(
    [
        T.StructField("original_id", _S),
        T.StructField("debtor_limit", _L),
        T.StructField("created_at", _TS),
    ]
)

INVOICE_UPDATES = T.StructType(
    [
        T.StructField("invoice_id", _S),
        T.StructField("update_status", _S),
        T.StructField("notes", _S),
    ]
)

# A saved run of the limit model: proposed limits in whole dollars.
LIMIT_PROPOSALS = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("adjusted_broker_limit_2", _L),
        T.StructField("change", T.BooleanType()),
    ]
)

SOURCE_SCHEMAS = {
    "debtors": DEBTORS,
    "brokers": BROKERS,
    "invoices": INVOICES,
    "debtors_history": DEBTORS_HISTORY,
    "invoice_updates": INVOICE_UPDATES,
    "limit_proposals": LIMIT_PROPOSALS,
}

# The published exhaustion scorecard (report debtor_level).
SCORECARD = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("ageing", _L),
        T.StructField("name", _S),
        T.StructField("debtor_limit", _L),
        T.StructField("open_invoice_volume", _L),
        T.StructField("dot", _S),
        T.StructField("limit_exceeded_by", _L),
        T.StructField("debtor_id", _S),
        T.StructField("invoice_created_l30", _L),
        T.StructField("invoice_flagged_l30", _L),
        T.StructField("avg_dtp_l30", T.DoubleType()),
        T.StructField("perc_invoices_flagged_l30", T.DoubleType()),
    ]
)
