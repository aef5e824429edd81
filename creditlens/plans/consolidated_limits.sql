-- One modelled limit per debtor registration.
{limit_model}
SELECT id, name, mc, dot, rating, current_approved_total, adjusted_broker_limit, debtor_limit, CAST(correction_flag AS INTEGER) AS correction_flag FROM consolidated
