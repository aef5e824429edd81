-- Paid invoices per client: days to pay, share paid after more than 60 days, debtors involved.
WITH paid AS (
  SELECT DISTINCT id, client_id, debtor_id,
         CAST(trunc((epoch_us(paid_date) - epoch_us(approved_date)) / 86400000000.0) AS BIGINT) AS days
  FROM invoices
  WHERE approved_date IS NOT NULL AND paid_date IS NOT NULL
)
SELECT client_id, COUNT(*) AS invoices_paid, AVG(days) AS mean_days_to_pay,
       100.0 * COUNT(*) FILTER (WHERE days > 60) / COUNT(*) AS late_share_pct,
       COUNT(DISTINCT debtor_id) AS debtors,
       COUNT(DISTINCT debtor_id) FILTER (WHERE days > 60) AS late_debtors
FROM paid
GROUP BY client_id
