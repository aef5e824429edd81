-- A lookup without a name, registry number or id finds nothing.
SELECT d.id, d.name, b.dot
FROM debtors d
LEFT JOIN brokers b ON b.debtor_id = d.id
WHERE FALSE
