-- Mean and sample deviation (0 with fewer than two values) of six measures
-- over each trailing window of each weekly series.
WITH series AS (SELECT DISTINCT ON (id, snapshot_date) * FROM (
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
) ORDER BY id, snapshot_date),
per AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY snapshot_date) AS k FROM series),
cadence AS (
  SELECT id, MAX(CASE WHEN k = 2 THEN snapshot_date END) - MIN(snapshot_date) AS gap,
         MIN(snapshot_date) AS first_date, MAX(snapshot_date) AS last_date
  FROM per GROUP BY id
),
units AS (
  SELECT id, gap, first_date, last_date, CASE WHEN gap = 1 THEN 'days' WHEN gap = 7 THEN 'weeks'
                                  WHEN gap BETWEEN 28 AND 31 THEN 'months' END AS unit
  FROM cadence
),
cohorts AS (SELECT * FROM (VALUES ('52', 52), ('12', 12)) c(cohort, n)),
windows AS (
  SELECT u.id, c.cohort, CAST(u.last_date - CAST(c.n * u.gap AS INTEGER) AS DATE) AS start_date, u.last_date AS end_date, u.unit
  FROM units u CROSS JOIN cohorts c WHERE u.unit IS NOT NULL
),
inside AS (
  SELECT w.cohort, w.start_date, w.end_date, w.unit, s.*
  FROM windows w JOIN series s ON s.id = w.id AND s.snapshot_date >= w.start_date AND s.snapshot_date <= w.end_date
),
counted AS (
  SELECT id, cohort, start_date, end_date, COUNT(*) AS rows, 'last ' || COUNT(*) || ' ' || unit AS label
  FROM inside GROUP BY id, cohort, start_date, end_date, unit
),
long AS (
  SELECT id, cohort, 'open_invoices_in_point' AS metric, CAST("open_invoices_in_point" AS DOUBLE) AS value FROM inside
  UNION ALL SELECT id, cohort, 'invoice_approved' AS metric, CAST("invoice_approved" AS DOUBLE) AS value FROM inside
  UNION ALL SELECT id, cohort, 'invoice_approved_dollars' AS metric, CAST("invoice_approved_dollars" AS DOUBLE) AS value FROM inside
  UNION ALL SELECT id, cohort, 'invoice_paid' AS metric, CAST("invoice_paid" AS DOUBLE) AS value FROM inside
  UNION ALL SELECT id, cohort, 'invoice_paid_dollars' AS metric, CAST("invoice_paid_dollars" AS DOUBLE) AS value FROM inside
  UNION ALL SELECT id, cohort, 'dtp' AS metric, CAST("dtp" AS DOUBLE) AS value FROM inside
)
SELECT l.id, l.cohort, c.label, l.metric, AVG(l.value) AS mean,
       CASE WHEN COUNT(l.value) < 2 THEN 0.0 ELSE STDDEV_SAMP(l.value) END AS std
FROM long l JOIN counted c ON c.id = l.id AND c.cohort = l.cohort
GROUP BY l.id, l.cohort, c.label, l.metric
