-- Gap-free weekly series per registration of the weekly report, plus the
-- week-to-date row flagged is_partial.
WITH closed AS (
WITH snaps AS (SELECT CAST(d AS DATE) AS snapshot_date FROM unnest(generate_series(DATE '2026-06-10' - 365 + CAST((8 - isodow(DATE '2026-06-10' - 365)) % 7 AS INTEGER) + 7, DATE '2026-06-10', INTERVAL 7 DAY)) AS t(d)),
inv AS (SELECT DISTINCT * FROM invoices WHERE (approved_date >= CAST(DATE '2026-06-10' - 455 AS TIMESTAMP) OR paid_date >= CAST(DATE '2026-06-10' - 455 AS TIMESTAMP))),
active AS (SELECT * FROM debtors WHERE status = 'active'),
m AS (
  SELECT s.snapshot_date, i.debtor_id,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - 7 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.id END) AS invoice_approved,
         COALESCE(CAST(SUM(CASE WHEN (i.approved_date > CAST(s.snapshot_date - 7 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.approved_accounts_receivable_amount END) AS DOUBLE) / 100, 0.0) AS invoice_approved_dollars,
         COUNT(DISTINCT CASE WHEN (i.paid_date > CAST(s.snapshot_date - 7 AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.id END) AS invoice_paid,
         COALESCE(CAST(SUM(CASE WHEN (i.paid_date > CAST(s.snapshot_date - 7 AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.approved_accounts_receivable_amount END) AS DOUBLE) / 100, 0.0) AS invoice_paid_dollars,
         AVG(CASE WHEN (i.paid_date > CAST(s.snapshot_date - 7 AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN (epoch_us(i.paid_date) - epoch_us(i.approved_date)) // 86400000000 END) AS dtp,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - 7 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) AND i.paid_date IS NULL THEN i.id END) AS open_invoices_till_date,
         CAST(COALESCE(SUM(CASE WHEN i.approved_date < CAST(s.snapshot_date AS TIMESTAMP)
                                 AND (i.paid_date IS NULL OR i.paid_date >= CAST(s.snapshot_date AS TIMESTAMP))
                            THEN i.approved_accounts_receivable_amount // 100 END), 0) AS BIGINT) AS open_invoices_in_point,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - 7 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.client_id END) AS no_of_clients
  FROM snaps s CROSS JOIN inv i
  WHERE i.debtor_id IN (SELECT id FROM active)
  GROUP BY s.snapshot_date, i.debtor_id
),
unpaid AS (
  SELECT debtor_id, AVG((epoch_us(CAST(DATE '2026-06-10' AS TIMESTAMP)) - epoch_us(approved_date)) // 86400000000) AS avg_ageing
  FROM (SELECT DISTINCT id, debtor_id, approved_date FROM invoices WHERE approved_date IS NOT NULL AND paid_date IS NULL)
  GROUP BY debtor_id
),
regs AS (SELECT DISTINCT debtor_id, mc, dot FROM brokers WHERE debtor_id IS NOT NULL)
SELECT m.snapshot_date, d.id, d.name, d.rating, d.approved_total AS current_approved_total, d.debtor_limit,
       r.mc, r.dot,
       (epoch_us(CAST(DATE '2026-06-10' AS TIMESTAMP)) - epoch_us(d.created_at)) // 86400000000 AS longevity_in_days,
       m.invoice_approved, m.invoice_approved_dollars, m.invoice_paid, m.invoice_paid_dollars, m.dtp,
       m.open_invoices_till_date, m.open_invoices_in_point, m.no_of_clients, u.avg_ageing
FROM m JOIN active d ON d.id = m.debtor_id
LEFT JOIN unpaid u ON u.debtor_id = d.id
LEFT JOIN regs r ON r.debtor_id = d.id
WHERE m.invoice_approved > 0 OR m.invoice_paid > 0
),
wtd AS (
WITH snaps AS (SELECT DATE '2026-06-10' AS snapshot_date),
inv AS (SELECT DISTINCT * FROM invoices WHERE (approved_date >= CAST(DATE '2026-06-10' - 35 AS TIMESTAMP) OR paid_date >= CAST(DATE '2026-06-10' - 35 AS TIMESTAMP))),
active AS (SELECT * FROM debtors WHERE status = 'active'),
m AS (
  SELECT s.snapshot_date, i.debtor_id,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - CAST(isodow(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.id END) AS invoice_approved,
         COALESCE(CAST(SUM(CASE WHEN (i.approved_date > CAST(s.snapshot_date - CAST(isodow(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.approved_accounts_receivable_amount END) AS DOUBLE) / 100, 0.0) AS invoice_approved_dollars,
         COUNT(DISTINCT CASE WHEN (i.paid_date > CAST(s.snapshot_date - CAST(isodow(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.id END) AS invoice_paid,
         COALESCE(CAST(SUM(CASE WHEN (i.paid_date > CAST(s.snapshot_date - CAST(isodow(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.approved_accounts_receivable_amount END) AS DOUBLE) / 100, 0.0) AS invoice_paid_dollars,
         AVG(CASE WHEN (i.paid_date > CAST(s.snapshot_date - CAST(isodow(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN (epoch_us(i.paid_date) - epoch_us(i.approved_date)) // 86400000000 END) AS dtp,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - CAST(isodow(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) AND i.paid_date IS NULL THEN i.id END) AS open_invoices_till_date,
         CAST(COALESCE(SUM(CASE WHEN i.approved_date < CAST(s.snapshot_date AS TIMESTAMP)
                                 AND (i.paid_date IS NULL OR i.paid_date >= CAST(s.snapshot_date AS TIMESTAMP))
                            THEN i.approved_accounts_receivable_amount // 100 END), 0) AS BIGINT) AS open_invoices_in_point,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - CAST(isodow(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.client_id END) AS no_of_clients
  FROM snaps s CROSS JOIN inv i
  WHERE i.debtor_id IN (SELECT id FROM active)
  GROUP BY s.snapshot_date, i.debtor_id
),
unpaid AS (
  SELECT debtor_id, AVG((epoch_us(CAST(DATE '2026-06-10' AS TIMESTAMP)) - epoch_us(approved_date)) // 86400000000) AS avg_ageing
  FROM (SELECT DISTINCT id, debtor_id, approved_date FROM invoices WHERE approved_date IS NOT NULL AND paid_date IS NULL)
  GROUP BY debtor_id
),
regs AS (SELECT DISTINCT debtor_id, mc, dot FROM brokers WHERE debtor_id IS NOT NULL)
SELECT m.snapshot_date, d.id, d.name, d.rating, d.approved_total AS current_approved_total, d.debtor_limit,
       r.mc, r.dot,
       (epoch_us(CAST(DATE '2026-06-10' AS TIMESTAMP)) - epoch_us(d.created_at)) // 86400000000 AS longevity_in_days,
       m.invoice_approved, m.invoice_approved_dollars, m.invoice_paid, m.invoice_paid_dollars, m.dtp,
       m.open_invoices_till_date, m.open_invoices_in_point, m.no_of_clients, u.avg_ageing
FROM m JOIN active d ON d.id = m.debtor_id
LEFT JOIN unpaid u ON u.debtor_id = d.id
LEFT JOIN regs r ON r.debtor_id = d.id
),
regs AS (SELECT DISTINCT id, mc, dot FROM closed),
cal AS (SELECT CAST(d AS DATE) AS snapshot_date FROM unnest(generate_series(
         DATE '2026-06-10' - 365 + CAST((8 - isodow(DATE '2026-06-10' - 365)) % 7 AS INTEGER) + 7, DATE '2026-06-10', INTERVAL 7 DAY)) AS t(d)),
allrows AS (
  SELECT r.id, r.mc, r.dot, c.snapshot_date, FALSE AS is_partial, m.invoice_approved, m.invoice_approved_dollars,
         m.invoice_paid, m.invoice_paid_dollars, m.dtp, m.open_invoices_in_point, m.no_of_clients
  FROM regs r CROSS JOIN cal c
  LEFT JOIN closed m ON m.id = r.id AND m.mc IS NOT DISTINCT FROM r.mc AND m.dot IS NOT DISTINCT FROM r.dot
                    AND m.snapshot_date = c.snapshot_date
  UNION ALL
  SELECT r.id, r.mc, r.dot, DATE '2026-06-10', TRUE, w.invoice_approved, w.invoice_approved_dollars,
         w.invoice_paid, w.invoice_paid_dollars, w.dtp, w.open_invoices_in_point, w.no_of_clients
  FROM regs r LEFT JOIN wtd w ON r.id = w.id AND r.mc IS NOT DISTINCT FROM w.mc AND r.dot IS NOT DISTINCT FROM w.dot
),
dense AS (
  SELECT id, mc, dot, snapshot_date, is_partial,
         COALESCE(invoice_approved, 0) AS invoice_approved, COALESCE(invoice_approved_dollars, 0.0) AS invoice_approved_dollars,
         COALESCE(invoice_paid, 0) AS invoice_paid, COALESCE(invoice_paid_dollars, 0.0) AS invoice_paid_dollars, dtp,
         CAST(COALESCE(LAST_VALUE(open_invoices_in_point IGNORE NULLS) OVER (
             PARTITION BY id, mc, dot ORDER BY snapshot_date, is_partial
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS open_invoices_in_point,
         COALESCE(no_of_clients, 0) AS no_of_clients
  FROM allrows
)
SELECT * FROM dense
