-- Payment measures of every debtor in the last six weeks and the week so far, every
-- invoice tested against every period.
WITH periods AS (
    SELECT DATE '2026-06-10' - (7 * k)::INTEGER AS s, false AS is_partial, 7 AS n FROM range(6) AS weeks(k)
    UNION ALL
    SELECT DATE '2026-06-10', true, isodow(DATE '2026-06-10')::INTEGER
), inv AS (
    SELECT DISTINCT id, debtor_id, coalesce(approved_accounts_receivable_amount, 0) AS cents, approved_date::DATE AS a, paid_date::DATE AS p
    FROM invoices
), measures AS (
    SELECT debtor_id, s AS snapshot_date, is_partial,
        count(*) FILTER (a > s - n AND a <= s)::DOUBLE AS invoice_approved,
        coalesce(sum(cents) FILTER (a > s - n AND a <= s), 0) / 100.0::DOUBLE AS invoice_approved_dollars,
        count(*) FILTER (p > s - n AND p <= s)::DOUBLE AS invoice_paid,
        coalesce(sum(cents) FILTER (p > s - n AND p <= s), 0) / 100.0::DOUBLE AS invoice_paid_dollars,
        coalesce(sum(cents) FILTER (a < s AND (p IS NULL OR p >= s)), 0) / 100.0::DOUBLE AS open_invoices_in_point
    FROM inv, periods
    GROUP BY ALL
)
SELECT * FROM measures UNPIVOT (
    value FOR metric IN (invoice_approved, invoice_approved_dollars, invoice_paid, invoice_paid_dollars, open_invoices_in_point))
