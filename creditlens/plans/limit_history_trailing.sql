-- Limit in force on each of the 91 dates ending 2026-06-10: the non-NULL
-- history row with the latest created_at among rows dated on or before the
-- date (ties: larger limit).
WITH dates AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM unnest(generate_series(DATE '2026-06-10' - 90, DATE '2026-06-10', INTERVAL 1 DAY)) AS t(d)
),
ranked AS (
  SELECT h.original_id, s.snapshot_date, h.debtor_limit,
         ROW_NUMBER() OVER (PARTITION BY h.original_id, s.snapshot_date
                            ORDER BY h.created_at DESC, h.debtor_limit DESC) AS rn
  FROM dates s
  JOIN debtors_history h
    ON h.debtor_limit IS NOT NULL AND h.original_id IS NOT NULL
   AND CAST(h.created_at AS DATE) <= s.snapshot_date
)
SELECT original_id, snapshot_date, CAST(debtor_limit AS DOUBLE) / 100 AS debtor_limit
FROM ranked WHERE rn = 1
