-- Refit limits raised by a fifth where still exceeded.
{limit_model}
SELECT id, mc, dot, current_approved_total, adjusted_broker_limit, uplifted FROM uplifted
