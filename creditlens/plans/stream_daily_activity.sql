-- Approvals and payments per debtor and calendar date, each invoice once.
WITH inv AS (SELECT DISTINCT id, debtor_id, approved_accounts_receivable_amount AS amt,
                    CAST(approved_date AS DATE) AS ad, CAST(paid_date AS DATE) AS pd FROM invoices),
ev AS (
  SELECT debtor_id, ad AS activity_date, id, amt, TRUE AS a FROM inv WHERE ad IS NOT NULL
  UNION ALL
  SELECT debtor_id, pd, id, amt, FALSE FROM inv WHERE pd IS NOT NULL
)
SELECT debtor_id, activity_date,
       COUNT(DISTINCT CASE WHEN a THEN id END) AS approved,
       CASE WHEN COUNT(CASE WHEN a THEN id END) > 0 THEN CAST(SUM(CASE WHEN a THEN amt END) AS DOUBLE) / 100 ELSE 0.0 END AS approved_dollars,
       COUNT(DISTINCT CASE WHEN NOT a THEN id END) AS paid,
       CASE WHEN COUNT(CASE WHEN NOT a THEN id END) > 0 THEN CAST(SUM(CASE WHEN NOT a THEN amt END) AS DOUBLE) / 100 ELSE 0.0 END AS paid_dollars
FROM ev GROUP BY debtor_id, activity_date
