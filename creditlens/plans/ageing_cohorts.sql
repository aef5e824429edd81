-- Distinct exhausted debtors per overlapping streak cohort.
WITH exhausted_rows AS (
  SELECT DISTINCT d.id, d.name, d.debtor_limit // 100 AS debtor_limit, d.approved_total // 100 AS approved_total, b.dot
  FROM debtors d LEFT JOIN brokers b ON b.debtor_id = d.id
  WHERE d.status = 'active' AND d.debtor_limit IS NOT NULL AND d.debtor_limit <> 100
    AND d.approved_total >= d.debtor_limit
),
exhausted AS (SELECT id, created_at FROM debtors WHERE id IN (SELECT id FROM exhausted_rows)),
ticks AS (
  SELECT e.id, g.tick
  FROM exhausted e,
       LATERAL (SELECT unnest(generate_series(e.created_at, TIMESTAMP '2026-06-10 00:00:00', INTERVAL 1 DAY)) AS tick) g
),
inv AS (SELECT DISTINCT * FROM invoices),
volume AS (
  SELECT t.id, CAST(t.tick AS DATE) AS snapshot_date, SUM(i.approved_accounts_receivable_amount) AS cents
  FROM ticks t JOIN inv i
    ON i.debtor_id = t.id AND i.approved_date IS NOT NULL AND i.approved_date < t.tick
   AND (i.paid_date IS NULL OR i.paid_date >= t.tick)
  GROUP BY t.id, CAST(t.tick AS DATE)
),
days AS (
  SELECT d.id, CAST(g.day AS DATE) AS snapshot_date
  FROM debtors d,
       LATERAL (SELECT unnest(generate_series(CAST(d.created_at AS DATE), DATE '2026-06-10', INTERVAL 1 DAY)) AS day) g
  WHERE d.id IN (SELECT id FROM volume)
),
limits AS (
  SELECT id, snapshot_date, debtor_limit FROM (
    SELECT x.id, x.snapshot_date, h.debtor_limit,
           ROW_NUMBER() OVER (PARTITION BY x.id, x.snapshot_date ORDER BY h.created_at DESC, h.debtor_limit DESC) AS rn
    FROM days x JOIN debtors_history h
      ON h.original_id = x.id AND h.debtor_limit IS NOT NULL AND CAST(h.created_at AS DATE) <= x.snapshot_date
  ) WHERE rn = 1
),
pairs AS (
  SELECT v.id, v.snapshot_date, COALESCE(v.cents >= l.debtor_limit, FALSE) AS hit
  FROM volume v JOIN limits l ON l.id = v.id AND l.snapshot_date = v.snapshot_date
),
ageing AS (
  SELECT p.id, CAST(COUNT(*) FILTER (WHERE p.hit AND (z.last_ok IS NULL OR p.snapshot_date > z.last_ok)) + 1 AS BIGINT) AS ageing
  FROM pairs p JOIN (SELECT id, MAX(CASE WHEN NOT hit THEN snapshot_date END) AS last_ok FROM pairs GROUP BY id) z
    ON z.id = p.id
  GROUP BY p.id
),
flags AS (
  SELECT invoice_id,
         MAX(CASE WHEN update_status LIKE '%broker limit exceeded%' THEN 1 ELSE 0 END) AS limit_exceeded,
         MAX(CASE WHEN notes LIKE '%redd%' THEN 1 ELSE 0 END) AS flagged_redd,
         MAX(CASE WHEN notes LIKE '%bypass%' THEN 1 ELSE 0 END) AS bypass_flag
  FROM invoice_updates GROUP BY invoice_id
),
breaches AS (
  SELECT i.id, i.debtor_id, i.created_at, i.approved_date, i.paid_date,
         CASE WHEN i.created_at >= TIMESTAMP '2026-05-11 00:00:00' THEN i.id END AS invoice_id_created_l30,
         CAST(CASE WHEN i.created_at >= TIMESTAMP '2026-05-11 00:00:00' THEN f.limit_exceeded END AS INTEGER) AS limit_exceeded,
         CAST(CASE WHEN i.created_at >= TIMESTAMP '2026-05-11 00:00:00' THEN f.flagged_redd END AS INTEGER) AS flagged_redd,
         CAST(CASE WHEN i.created_at >= TIMESTAMP '2026-05-11 00:00:00' THEN f.bypass_flag END AS INTEGER) AS bypass_flag,
         CASE WHEN i.paid_date >= TIMESTAMP '2026-05-11 00:00:00'
              THEN (epoch_us(i.paid_date) - epoch_us(i.approved_date)) // 86400000000 END AS dtp
  FROM inv i LEFT JOIN flags f ON f.invoice_id = i.id
  WHERE i.debtor_id IN (SELECT id FROM volume)
),
summary AS (
  SELECT debtor_id,
         COUNT(DISTINCT invoice_id_created_l30) AS invoice_created_l30,
         COUNT(DISTINCT CASE WHEN invoice_id_created_l30 IS NOT NULL AND limit_exceeded = 1 THEN id END) AS invoice_flagged_l30,
         AVG(dtp) AS avg_dtp_l30
  FROM breaches GROUP BY debtor_id
),
summary2 AS (
  SELECT *, CASE WHEN invoice_created_l30 = 0 THEN NULL
                 ELSE 100.0 * invoice_flagged_l30 / invoice_created_l30 END AS perc_invoices_flagged_l30
  FROM summary
),
scorecard AS (
  SELECT COALESCE(a.id, e.id, s.debtor_id) AS id, a.ageing, e.name, e.debtor_limit,
         e.approved_total AS open_invoice_volume, e.dot, e.approved_total - e.debtor_limit AS limit_exceeded_by,
         s.debtor_id, s.invoice_created_l30, s.invoice_flagged_l30, s.avg_dtp_l30,
         CAST(s.perc_invoices_flagged_l30 AS DOUBLE) AS perc_invoices_flagged_l30
  FROM ageing a
  FULL OUTER JOIN exhausted_rows e ON e.id = a.id
  FULL OUTER JOIN summary2 s ON s.debtor_id = COALESCE(a.id, e.id)
)
SELECT c.label AS ageing_cohort, c.ord AS sort_order,
       (SELECT COUNT(DISTINCT id) FROM scorecard s WHERE s.ageing IS NOT NULL AND
          CASE c.ord WHEN 1 THEN s.ageing = 1 WHEN 2 THEN s.ageing <= 7 WHEN 3 THEN s.ageing <= 15 ELSE s.ageing > 15 END) AS broker_count
FROM (VALUES ('brokers exhausted today', 1), ('brokers exhausted since the last 7 days', 2),
             ('brokers exhausted since the last 15 days', 3), ('brokers exhausted for more than 15 days', 4)) c(label, ord)
