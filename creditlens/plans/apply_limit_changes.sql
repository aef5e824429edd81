-- Proposed limits of the saved run that are not the live limits.
SELECT d.id, d.debtor_limit AS previous_limit, p.adjusted_broker_limit_2 * 100 AS new_limit, TIMESTAMP '2026-06-11' AS applied_at
FROM limit_proposals p JOIN debtors d USING (id)
WHERE NOT p.change AND (d.debtor_limit IS NULL OR trunc(d.debtor_limit / 100) <> p.adjusted_broker_limit_2)
