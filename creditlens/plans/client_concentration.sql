-- Client concentration per debtor and trailing window.
WITH inv AS (SELECT DISTINCT * FROM invoices WHERE approved_date IS NOT NULL),
anchors AS (SELECT debtor_id, CAST(MAX(approved_date) AS DATE) AS anchor FROM inv GROUP BY debtor_id),
cohorts AS (SELECT * FROM (VALUES (52), (12)) c(cohort)),
per AS (
  SELECT i.debtor_id, c.cohort, i.client_id, SUM(i.approved_accounts_receivable_amount) AS cents
  FROM inv i JOIN anchors a ON a.debtor_id = i.debtor_id CROSS JOIN cohorts c
  WHERE CAST(i.approved_date AS DATE) >= a.anchor - c.cohort * 7 AND CAST(i.approved_date AS DATE) <= a.anchor
  GROUP BY i.debtor_id, c.cohort, i.client_id
),
shares AS (
  SELECT debtor_id, CAST(cohort AS INTEGER) AS cohort, client_id, CAST(cents AS DOUBLE) / 100 AS dollars,
         CAST(ROW_NUMBER() OVER (PARTITION BY debtor_id, cohort ORDER BY cents DESC, client_id ASC NULLS LAST) AS INTEGER) AS rank,
         100.0 * SUM(cents) OVER (PARTITION BY debtor_id, cohort ORDER BY cents DESC, client_id ASC NULLS LAST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / NULLIF(SUM(cents) OVER (PARTITION BY debtor_id, cohort), 0) AS cum_share_pct
  FROM per
),
sized AS (SELECT *, COUNT(*) OVER (PARTITION BY debtor_id, cohort) AS n FROM shares)
SELECT debtor_id, cohort, 'last ' || cohort || ' weeks' AS label, COUNT(*) AS client_count,
       CAST(MAX(CASE WHEN rank = LEAST(3, n) THEN cum_share_pct END) AS DOUBLE) AS top3_share_pct,
       CAST(MIN(CASE WHEN cum_share_pct >= 25 THEN rank END) AS INTEGER) AS clients_for_25,
       CAST(MIN(CASE WHEN cum_share_pct >= 50 THEN rank END) AS INTEGER) AS clients_for_50,
       CAST(MIN(CASE WHEN cum_share_pct >= 75 THEN rank END) AS INTEGER) AS clients_for_75,
       SUM(dollars) / COUNT(*) AS dollars_per_client
FROM sized GROUP BY debtor_id, cohort
