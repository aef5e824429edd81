-- Open volume of each active debtor registration at Monday 00:00
-- US/Eastern, Mondays from the second one on or after 2026-06-10 - 365 days,
-- counting invoices approved since 2026-06-10 - 455 days.
WITH mondays AS (
  SELECT CAST(d AS DATE) AS monday
  FROM unnest(generate_series(
         DATE '2026-06-10' - 365 + CAST((8 - isodow(DATE '2026-06-10' - 365)) % 7 AS INTEGER) + 7,
         DATE '2026-06-10', INTERVAL 7 DAY)) AS t(d)
),
ticks AS (
  SELECT monday, timezone('UTC', timezone('America/New_York', CAST(monday AS TIMESTAMP))) AS tick FROM mondays
),
inv AS (SELECT DISTINCT * FROM invoices WHERE approved_date >= CAST(DATE '2026-06-10' - 455 AS TIMESTAMP)),
vol AS (
  SELECT i.debtor_id, t.monday, SUM(i.approved_accounts_receivable_amount) AS cents
  FROM ticks t JOIN inv i
    ON i.approved_date < t.tick AND (i.paid_date IS NULL OR i.paid_date >= t.tick)
  GROUP BY i.debtor_id, t.monday
),
regs AS (SELECT DISTINCT debtor_id, mc, dot FROM brokers WHERE debtor_id IS NOT NULL)
SELECT d.id, d.name, r.mc, r.dot, d.rating, CAST(d.approved_total AS DOUBLE) / 100 AS current_approved_total,
       d.debtor_limit, CAST(v.monday - 1 AS DATE) AS report_date, CAST(v.cents AS DOUBLE) / 100 AS approved_amount
FROM vol v
JOIN debtors d ON d.id = v.debtor_id AND d.status = 'active'
LEFT JOIN regs r ON r.debtor_id = d.id
