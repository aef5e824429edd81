-- Every distinct history row of the debtor with the most history rows
-- (ties: smallest id), on each of the 91 dates by which it took effect.
WITH dates AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM unnest(generate_series(DATE '2026-06-10' - 90, DATE '2026-06-10', INTERVAL 1 DAY)) AS t(d)
),
chosen AS (
  SELECT original_id FROM debtors_history WHERE original_id IS NOT NULL
  GROUP BY original_id ORDER BY COUNT(*) DESC, original_id ASC LIMIT 1
),
rows AS (
  SELECT DISTINCT original_id, debtor_limit, created_at FROM debtors_history
  WHERE original_id IN (SELECT original_id FROM chosen)
)
SELECT r.original_id, r.debtor_limit, r.created_at, s.snapshot_date
FROM rows r JOIN dates s ON CAST(r.created_at AS DATE) <= s.snapshot_date
