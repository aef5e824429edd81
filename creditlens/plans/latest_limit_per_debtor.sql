-- Newest non-NULL history limit per debtor (ties: larger) beside the live limit.
WITH ranked AS (
  SELECT original_id, debtor_limit, created_at,
         ROW_NUMBER() OVER (PARTITION BY original_id ORDER BY created_at DESC, debtor_limit DESC) AS rn
  FROM debtors_history WHERE debtor_limit IS NOT NULL
)
SELECT r.original_id, r.debtor_limit AS history_limit, r.created_at AS changed_at,
       d.debtor_limit AS live_limit,
       COALESCE(r.debtor_limit = d.debtor_limit, FALSE) AS matches
FROM ranked r LEFT JOIN debtors d ON d.id = r.original_id
WHERE r.rn = 1
