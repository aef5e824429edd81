-- Measures on calendar dates for snapshots 2025-06-11, +7 days, ... through
-- 2026-06-10, for every debtor key with any invoice (NULL is a key).
WITH snaps AS (SELECT CAST(d AS DATE) AS snapshot_date FROM unnest(generate_series(DATE '2026-06-10' - 364, DATE '2026-06-10', INTERVAL 7 DAY)) AS t(d)),
inv AS (SELECT DISTINCT id, debtor_id, client_id, approved_accounts_receivable_amount AS amt,
               CAST(approved_date AS DATE) AS ad, CAST(paid_date AS DATE) AS pd FROM invoices),
keys AS (SELECT DISTINCT debtor_id FROM inv),
m AS (
  SELECT s.snapshot_date, k.debtor_id,
         COUNT(DISTINCT CASE WHEN i.ad > s.snapshot_date - 7 AND i.ad <= s.snapshot_date THEN i.id END) AS invoice_approved,
         COALESCE(CAST(SUM(CASE WHEN i.ad > s.snapshot_date - 7 AND i.ad <= s.snapshot_date THEN i.amt END) AS DOUBLE) / 100, 0.0) AS invoice_approved_dollars,
         COUNT(DISTINCT CASE WHEN i.pd > s.snapshot_date - 7 AND i.pd <= s.snapshot_date THEN i.id END) AS invoice_paid,
         COALESCE(CAST(SUM(CASE WHEN i.pd > s.snapshot_date - 7 AND i.pd <= s.snapshot_date THEN i.amt END) AS DOUBLE) / 100, 0.0) AS invoice_paid_dollars,
         AVG(CASE WHEN i.pd > s.snapshot_date - 7 AND i.pd <= s.snapshot_date THEN i.pd - i.ad END) AS dtp,
         COUNT(DISTINCT CASE WHEN i.ad > s.snapshot_date - 7 AND i.ad <= s.snapshot_date AND i.pd IS NULL THEN i.id END) AS open_invoices_till_date,
         COALESCE(CAST(SUM(CASE WHEN i.ad < s.snapshot_date AND (i.pd IS NULL OR i.pd >= s.snapshot_date) THEN i.amt END) AS DOUBLE) / 100, 0.0) AS open_invoices_in_point,
         COUNT(DISTINCT CASE WHEN i.ad > s.snapshot_date - 7 AND i.ad <= s.snapshot_date THEN i.client_id END) AS no_of_clients
  FROM keys k CROSS JOIN snaps s
  LEFT JOIN inv i ON i.debtor_id IS NOT DISTINCT FROM k.debtor_id
  GROUP BY s.snapshot_date, k.debtor_id
),
ageing AS (
  SELECT debtor_id, AVG(DATE '2026-06-10' - ad) AS avg_ageing FROM inv WHERE ad IS NOT NULL AND pd IS NULL GROUP BY debtor_id
)
SELECT m.*, a.avg_ageing FROM m LEFT JOIN ageing a ON a.debtor_id IS NOT DISTINCT FROM m.debtor_id
