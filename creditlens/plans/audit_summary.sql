-- Applied and unapplied proposal counts.
SELECT COALESCE(p.adjusted_broker_limit_2 = d.debtor_limit // 100, FALSE) AS limit_audit, COUNT(*) AS count
FROM limit_proposals p JOIN debtors d ON d.id = p.id
WHERE p.change = FALSE
GROUP BY 1
