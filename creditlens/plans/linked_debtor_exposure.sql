-- Accounts of one company, found by following links from every debtor.
WITH RECURSIVE marks AS (
    SELECT id, 'name' AS kind, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g')) AS value FROM debtors
    UNION
    SELECT debtor_id, 'dot', trim(dot, E' \t\r\n') FROM brokers WHERE debtor_id IN (SELECT id FROM debtors)
), reached AS (
    SELECT id, id AS other FROM debtors
    UNION
    SELECT r.id, b.id FROM reached r
    JOIN marks a ON a.id = r.other JOIN marks b ON b.kind = a.kind AND b.value = a.value AND a.value <> ''
), companies AS (
    SELECT r.id, min(r.other) AS company_id, count(*) AS accounts, sum(d.approved_total)::BIGINT AS company_open,
        max(d.debtor_limit) FILTER (d.debtor_limit <> 100) AS largest_limit
    FROM reached r JOIN debtors d ON d.id = r.other
    GROUP BY r.id
)
SELECT *, coalesce(company_open >= largest_limit, false) AS over_limit FROM companies
