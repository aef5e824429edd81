-- Weekly share of newly created invoices flagged over the broker limit,
-- weeks (w - 7 days, w] ending on the Mondays of the weekly report.
WITH mondays AS (
  SELECT CAST(d AS DATE) AS w
  FROM unnest(generate_series(
         DATE '2026-06-10' - 365 + CAST((8 - isodow(DATE '2026-06-10' - 365)) % 7 AS INTEGER) + 7,
         DATE '2026-06-10', INTERVAL 7 DAY)) AS t(d)
),
inv AS (SELECT DISTINCT id, debtor_id, created_at FROM invoices),
flagged AS (SELECT invoice_id FROM invoice_updates WHERE update_status LIKE '%broker limit exceeded%')
SELECT i.debtor_id, m.w AS snapshot_date, COUNT(DISTINCT i.id) AS created,
       COUNT(DISTINCT CASE WHEN i.id IN (SELECT invoice_id FROM flagged) THEN i.id END) AS flagged,
       100.0 * COUNT(DISTINCT CASE WHEN i.id IN (SELECT invoice_id FROM flagged) THEN i.id END) / COUNT(DISTINCT i.id) AS pct_flagged
FROM mondays m JOIN inv i
  ON i.created_at > CAST(m.w - 7 AS TIMESTAMP) AND i.created_at <= CAST(m.w AS TIMESTAMP)
GROUP BY i.debtor_id, m.w
