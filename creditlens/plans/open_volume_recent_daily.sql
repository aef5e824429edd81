-- Daily Eastern-midnight open volume over 31 days for debtors over the first-pass limit.
{limit_model}
SELECT id, name, mc, dot, rating, current_approved_total, debtor_limit, report_date, approved_amount FROM recent
