-- Statistics of uncorrected debtors' weekly open volume.
{limit_model}
SELECT id, mc, dot, name, rating, current_approved_total, debtor_limit, mean, std_dev, median, iqr, cv FROM wstats2
