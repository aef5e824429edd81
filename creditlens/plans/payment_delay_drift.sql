-- Mean complete days from approval to payment, per debtor, for invoices paid in
-- (as_of - 30 days, as_of] against those paid in (as_of - 120 days, as_of - 30 days].
WITH paid AS (
  SELECT DISTINCT id, debtor_id, approved_date, paid_date,
         CAST((epoch_us(paid_date) - epoch_us(approved_date)) // 86400000000 AS DOUBLE) AS dtp
  FROM invoices
  WHERE approved_date IS NOT NULL AND paid_date IS NOT NULL
    AND paid_date > TIMESTAMP '2026-02-10 00:00:00' AND paid_date <= TIMESTAMP '2026-06-10 00:00:00'
),
g AS (
  SELECT debtor_id,
         COUNT(CASE WHEN paid_date > TIMESTAMP '2026-05-11 00:00:00' THEN id END) AS recent_paid,
         AVG(CASE WHEN paid_date > TIMESTAMP '2026-05-11 00:00:00' THEN dtp END) AS recent_avg_dtp,
         COUNT(CASE WHEN paid_date <= TIMESTAMP '2026-05-11 00:00:00' THEN id END) AS prior_paid,
         AVG(CASE WHEN paid_date <= TIMESTAMP '2026-05-11 00:00:00' THEN dtp END) AS prior_avg_dtp
  FROM paid GROUP BY debtor_id
)
SELECT debtor_id, recent_paid, recent_avg_dtp, prior_paid, prior_avg_dtp,
       recent_avg_dtp - prior_avg_dtp AS dtp_change,
       COALESCE(recent_avg_dtp - prior_avg_dtp > 0, FALSE) AS slowing
FROM g
