-- Statistical first-pass limits from weekly balances.
{limit_model}
SELECT id, mc, dot, name, rating, current_approved_total, debtor_limit, broker_limit, adjusted_broker_limit, exhausted FROM first_pass2
