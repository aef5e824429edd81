-- When each debtor's invoices were open, by midnight in New York.
WITH local AS (
    SELECT DISTINCT id, debtor_id, approved_accounts_receivable_amount AS amount, approved_date::DATE AS approved_on,
        (approved_date AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York')::DATE + 1 AS open_from,
        (paid_date AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York')::DATE AS open_until
    FROM invoices WHERE approved_date IS NOT NULL
)
SELECT debtor_id, approved_on, open_from, open_until, count(*) AS invoices, sum(amount)::BIGINT AS amount
FROM local WHERE open_until IS NULL OR open_until >= open_from
GROUP BY ALL
