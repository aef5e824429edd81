-- Rows written per daily report.
SELECT 'segment_level_data_daily' AS report, (SELECT COUNT(*) FROM (
WITH snaps AS (SELECT CAST(d AS DATE) AS snapshot_date FROM unnest(generate_series(DATE '2026-06-10' - 60, DATE '2026-06-10', INTERVAL 1 DAY)) AS t(d)),
inv AS (SELECT DISTINCT * FROM invoices WHERE (approved_date >= CAST(DATE '2026-06-10' - 75 AS TIMESTAMP) OR paid_date >= CAST(DATE '2026-06-10' - 75 AS TIMESTAMP))),
active AS (SELECT * FROM debtors WHERE status = 'active'),
m AS (
  SELECT s.snapshot_date, i.debtor_id,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - 1 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.id END) AS invoice_approved,
         COALESCE(CAST(SUM(CASE WHEN (i.approved_date > CAST(s.snapshot_date - 1 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.approved_accounts_receivable_amount END) AS DOUBLE) / 100, 0.0) AS invoice_approved_dollars,
         COUNT(DISTINCT CASE WHEN (i.paid_date > CAST(s.snapshot_date - 1 AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.id END) AS invoice_paid,
         COALESCE(CAST(SUM(CASE WHEN (i.paid_date > CAST(s.snapshot_date - 1 AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.approved_accounts_receivable_amount END) AS DOUBLE) / 100, 0.0) AS invoice_paid_dollars,
         AVG(CASE WHEN (i.paid_date > CAST(s.snapshot_date - 1 AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN (epoch_us(i.paid_date) - epoch_us(i.approved_date)) // 86400000000 END) AS dtp,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - 1 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) AND i.paid_date IS NULL THEN i.id END) AS open_invoices_till_date,
         CAST(COALESCE(SUM(CASE WHEN i.approved_date < CAST(s.snapshot_date AS TIMESTAMP)
                                 AND (i.paid_date IS NULL OR i.paid_date >= CAST(s.snapshot_date AS TIMESTAMP))
                            THEN i.approved_accounts_receivable_amount // 100 END), 0) AS BIGINT) AS open_invoices_in_point,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - 1 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.client_id END) AS no_of_clients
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
)) AS rows
UNION ALL
SELECT 'segment_level_data_weekly' AS report, (SELECT COUNT(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'segment_level_data_monthly' AS report, (SELECT COUNT(*) FROM (
WITH snaps AS (SELECT CAST(d AS DATE) AS snapshot_date FROM unnest(generate_series(CAST(date_trunc('month', DATE '2026-06-10') - INTERVAL 24 MONTH AS DATE), CAST(date_trunc('month', DATE '2026-06-10') AS DATE), INTERVAL 1 MONTH)) AS t(d)),
inv AS (SELECT DISTINCT * FROM invoices WHERE (approved_date >= CAST(DATE '2026-06-10' - 730 AS TIMESTAMP) OR paid_date >= CAST(DATE '2026-06-10' - 730 AS TIMESTAMP))),
active AS (SELECT * FROM debtors WHERE status = 'active'),
m AS (
  SELECT s.snapshot_date, i.debtor_id,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - 30 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.id END) AS invoice_approved,
         COALESCE(CAST(SUM(CASE WHEN (i.approved_date > CAST(s.snapshot_date - 30 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.approved_accounts_receivable_amount END) AS DOUBLE) / 100, 0.0) AS invoice_approved_dollars,
         COUNT(DISTINCT CASE WHEN (i.paid_date > CAST(s.snapshot_date - 30 AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.id END) AS invoice_paid,
         COALESCE(CAST(SUM(CASE WHEN (i.paid_date > CAST(s.snapshot_date - 30 AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.approved_accounts_receivable_amount END) AS DOUBLE) / 100, 0.0) AS invoice_paid_dollars,
         AVG(CASE WHEN (i.paid_date > CAST(s.snapshot_date - 30 AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN (epoch_us(i.paid_date) - epoch_us(i.approved_date)) // 86400000000 END) AS dtp,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - 30 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) AND i.paid_date IS NULL THEN i.id END) AS open_invoices_till_date,
         CAST(COALESCE(SUM(CASE WHEN i.approved_date < CAST(s.snapshot_date AS TIMESTAMP)
                                 AND (i.paid_date IS NULL OR i.paid_date >= CAST(s.snapshot_date AS TIMESTAMP))
                            THEN i.approved_accounts_receivable_amount // 100 END), 0) AS BIGINT) AS open_invoices_in_point,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - 30 AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.client_id END) AS no_of_clients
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
)) AS rows
UNION ALL
SELECT 'segment_level_data_week_start_to_date' AS report, (SELECT COUNT(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'segment_level_data_month_start_to_date' AS report, (SELECT COUNT(*) FROM (
WITH snaps AS (SELECT DATE '2026-06-10' AS snapshot_date),
inv AS (SELECT DISTINCT * FROM invoices ),
active AS (SELECT * FROM debtors WHERE status = 'active'),
m AS (
  SELECT s.snapshot_date, i.debtor_id,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - CAST(dayofmonth(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.id END) AS invoice_approved,
         COALESCE(CAST(SUM(CASE WHEN (i.approved_date > CAST(s.snapshot_date - CAST(dayofmonth(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.approved_accounts_receivable_amount END) AS DOUBLE) / 100, 0.0) AS invoice_approved_dollars,
         COUNT(DISTINCT CASE WHEN (i.paid_date > CAST(s.snapshot_date - CAST(dayofmonth(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.id END) AS invoice_paid,
         COALESCE(CAST(SUM(CASE WHEN (i.paid_date > CAST(s.snapshot_date - CAST(dayofmonth(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.approved_accounts_receivable_amount END) AS DOUBLE) / 100, 0.0) AS invoice_paid_dollars,
         AVG(CASE WHEN (i.paid_date > CAST(s.snapshot_date - CAST(dayofmonth(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.paid_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN (epoch_us(i.paid_date) - epoch_us(i.approved_date)) // 86400000000 END) AS dtp,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - CAST(dayofmonth(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) AND i.paid_date IS NULL THEN i.id END) AS open_invoices_till_date,
         CAST(COALESCE(SUM(CASE WHEN i.approved_date < CAST(s.snapshot_date AS TIMESTAMP)
                                 AND (i.paid_date IS NULL OR i.paid_date >= CAST(s.snapshot_date AS TIMESTAMP))
                            THEN i.approved_accounts_receivable_amount // 100 END), 0) AS BIGINT) AS open_invoices_in_point,
         COUNT(DISTINCT CASE WHEN (i.approved_date > CAST(s.snapshot_date - CAST(dayofmonth(DATE '2026-06-10') AS INTEGER) AS TIMESTAMP) AND i.approved_date <= CAST(s.snapshot_date AS TIMESTAMP)) THEN i.client_id END) AS no_of_clients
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
)) AS rows
UNION ALL
SELECT 'debtor_limit_l90' AS report, (SELECT COUNT(*) FROM (
WITH dates AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM unnest(generate_series(DATE '2026-06-10' - 90, DATE '2026-06-10', INTERVAL 1 DAY)) AS t(d)
),
ranked AS (
  SELECT h.original_id, s.snapshot_date, h.debtor_limit,
         ROW_NUMBER() OVER (PARTITION BY h.original_id, s.snapshot_date
                            ORDER BY h.created_at DESC, h.debtor_limit DESC) AS rn
  FROM dates s
  JOIN debtors_history h
    ON h.debtor_limit IS NOT NULL AND h.original_id IS NOT NULL
   AND CAST(h.created_at AS DATE) <= s.snapshot_date
)
SELECT original_id, snapshot_date, CAST(debtor_limit AS DOUBLE) / 100 AS debtor_limit
FROM ranked WHERE rn = 1
)) AS rows
UNION ALL
SELECT 'open_invoice_l90' AS report, (SELECT COUNT(*) FROM (
WITH dates AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM unnest(generate_series(DATE '2026-06-10' - 90, DATE '2026-06-10', INTERVAL 1 DAY)) AS t(d)
),
inv AS (SELECT DISTINCT * FROM invoices)
SELECT i.debtor_id AS id, s.snapshot_date,
       CAST(SUM(i.approved_accounts_receivable_amount) AS DOUBLE) / 100 AS approved_amount
FROM dates s
JOIN inv i
  ON i.approved_date IS NOT NULL
 AND i.approved_date < CAST(s.snapshot_date AS TIMESTAMP)
 AND (i.paid_date IS NULL OR i.paid_date >= CAST(s.snapshot_date AS TIMESTAMP))
WHERE i.debtor_id IN (SELECT id FROM debtors WHERE status = 'active')
GROUP BY i.debtor_id, s.snapshot_date
)) AS rows
