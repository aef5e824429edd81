-- Refit limits from the last 31 daily balances.
{limit_model}
SELECT id, mc, dot, name, rating, current_approved_total, debtor_limit, mean, std_dev, median, iqr, cv, adjusted_broker_limit, exhausted FROM second_pass
