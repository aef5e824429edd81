-- Per invoice: any status containing 'broker limit exceeded', any note
-- containing 'redd', any note containing 'bypass' (case-sensitive).
SELECT invoice_id,
       MAX(CASE WHEN update_status LIKE '%broker limit exceeded%' THEN 1 ELSE 0 END) AS limit_exceeded,
       MAX(CASE WHEN notes LIKE '%redd%' THEN 1 ELSE 0 END) AS flagged_redd,
       MAX(CASE WHEN notes LIKE '%bypass%' THEN 1 ELSE 0 END) AS bypass_flag
FROM invoice_updates
GROUP BY invoice_id
