-- Live limit, recommendation and 91-day peak balance per debtor.
{limit_model}
,
tdates AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM unnest(generate_series(DATE '2026-06-10' - 90, DATE '2026-06-10', INTERVAL 1 DAY)) AS t(d)
),
tinv AS (SELECT DISTINCT * FROM invoices),
tvol AS (
  SELECT i.debtor_id AS id, s.snapshot_date, CAST(SUM(i.approved_accounts_receivable_amount) AS DOUBLE) / 100 AS amt
  FROM tdates s JOIN tinv i
    ON i.approved_date IS NOT NULL AND i.approved_date < CAST(s.snapshot_date AS TIMESTAMP)
   AND (i.paid_date IS NULL OR i.paid_date >= CAST(s.snapshot_date AS TIMESTAMP))
  WHERE i.debtor_id IN (SELECT id FROM active)
  GROUP BY i.debtor_id, s.snapshot_date
),
peak AS (SELECT id, MAX(amt) AS peak_open_l90 FROM tvol GROUP BY id),
rec AS (SELECT id, MAX(adjusted_broker_limit_2) AS recommended, MAX(debtor_limit) AS lim FROM recommend GROUP BY id)
SELECT r.id, CAST(r.lim AS DOUBLE) / 100 AS live_limit, r.recommended, p.peak_open_l90,
       CAST(r.lim AS DOUBLE) / 100 - p.peak_open_l90 AS headroom,
       CAST(r.recommended AS DOUBLE) - CAST(r.lim AS DOUBLE) / 100 AS recommended_vs_live
FROM rec r LEFT JOIN peak p ON p.id = r.id
