-- Each distinct non-NULL limit change beside the previous one of the same
-- debtor, ordered by time then limit.
WITH rows AS (
  SELECT DISTINCT original_id, created_at, debtor_limit FROM debtors_history WHERE debtor_limit IS NOT NULL
)
SELECT original_id, created_at, debtor_limit,
       LAG(debtor_limit) OVER (PARTITION BY original_id ORDER BY created_at, debtor_limit) AS previous_debtor_limit
FROM rows
