-- Each proposed change of the saved run whose debtor exists: is it live now?
SELECT p.id, d.debtor_limit // 100 AS debtor_limit, p.adjusted_broker_limit_2,
       COALESCE(p.adjusted_broker_limit_2 = d.debtor_limit // 100, FALSE) AS limit_audit
FROM limit_proposals p JOIN debtors d ON d.id = p.id
WHERE p.change = FALSE
