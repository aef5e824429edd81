-- Limit changes with the debtor's highest open volume before and after, every
-- midnight of both windows looked up on its own.
WITH kept AS (
    SELECT original_id, created_at, max(debtor_limit) AS debtor_limit
    FROM debtors_history
    WHERE debtor_limit IS NOT NULL AND created_at::DATE <= DATE '2026-06-10'
    GROUP BY ALL
), changes AS (
    SELECT *, created_at::DATE AS day, lag(debtor_limit) OVER (PARTITION BY original_id ORDER BY created_at) AS previous
    FROM kept
    QUALIFY debtor_limit <> previous
), ticks AS (
    SELECT original_id, created_at, day, day + unnest(range(-29, 31))::INTEGER AS tick FROM changes
), balances AS (
    SELECT t.original_id, t.created_at, t.day, t.tick, coalesce(sum(i.approved_accounts_receivable_amount), 0) AS cents
    FROM ticks t
    LEFT JOIN (SELECT DISTINCT * FROM invoices) i
        ON i.debtor_id = t.original_id AND i.approved_date < t.tick AND (i.paid_date IS NULL OR i.paid_date >= t.tick)
    WHERE t.tick <= DATE '2026-06-10'
    GROUP BY ALL
), peaks AS (
    SELECT original_id, created_at, max(cents) FILTER (tick <= day) AS before, max(cents) FILTER (tick > day) AS after,
        count(*) FILTER (tick > day) AS days_after
    FROM balances
    GROUP BY ALL
)
SELECT c.original_id, c.created_at AS changed_at, c.previous / 100.0::DOUBLE AS previous_limit,
    c.debtor_limit / 100.0::DOUBLE AS new_limit, p.before / 100.0::DOUBLE AS peak_before, p.after / 100.0::DOUBLE AS peak_after,
    p.days_after::INTEGER AS days_after,
    CASE WHEN c.debtor_limit > c.previous THEN p.after > c.previous END AS raise_used,
    CASE WHEN c.debtor_limit < c.previous THEN p.after < c.debtor_limit END AS cut_respected
FROM changes c JOIN peaks p USING (original_id, created_at)
