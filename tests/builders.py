"""Small in-memory tables for hand-built test cases."""

from __future__ import annotations

import datetime as dt

from creditlens.sources import schemas
from creditlens.sources.tables import Tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def tables(spark, debtors=(), brokers=(), invoices=(), history=(), updates=(), proposals=()) -> Tables:
    def frame(rows, schema):
        return spark.createDataFrame(list(rows), schema)

    return Tables(
        debtors=frame(debtors, schemas.DEBTORS),
        brokers=frame(brokers, schemas.BROKERS),
        invoices=frame(invoices, schemas.INVOICES),
        debtors_history=frame(history, schemas.DEBTORS_HISTORY),
        invoice_updates=frame(updates, schemas.INVOICE_UPDATES),
        limit_proposals=frame(proposals, schemas.LIMIT_PROPOSALS),
    )


def debtor(id, limit=1000000, total=0, status="active", created="2000-01-01 00:00:00", name=None, rating="A"):
    return (id, name or f"Debtor {id}", status, rating, limit, total, ts(created))


def invoice(id, debtor_id, amount, approved, paid=None, created=None, client="c1"):
    approved_ts = ts(approved) if approved else None
    return (id, debtor_id, client, f"Debtor {debtor_id}", amount,
            ts(created) if created else (approved_ts or ts("2000-01-01 00:00:00")),
            approved_ts, ts(paid) if paid else None)
