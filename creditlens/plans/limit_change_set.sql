-- Debtors whose recommended limit differs from the live one.
{limit_model}
SELECT id, MAX(adjusted_broker_limit_2) AS broker_limit FROM recommend WHERE NOT change GROUP BY id
