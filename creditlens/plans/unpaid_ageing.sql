-- Mean whole-day age at 2026-06-10 00:00 of approved, unpaid invoices per debtor.
SELECT debtor_id, AVG((epoch_us(CAST(DATE '2026-06-10' AS TIMESTAMP)) - epoch_us(approved_date)) // 86400000000) AS avg_ageing
FROM (SELECT DISTINCT id, debtor_id, approved_date FROM invoices WHERE approved_date IS NOT NULL AND paid_date IS NULL)
GROUP BY debtor_id
