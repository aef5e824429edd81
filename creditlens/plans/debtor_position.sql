-- Every debtor's whole-dollar limit and stored volume with registry number.
SELECT DISTINCT d.id, d.name, d.debtor_limit // 100 AS debtor_limit, d.approved_total // 100 AS approved_total, b.dot
FROM debtors d
LEFT JOIN brokers b ON b.debtor_id = d.id
