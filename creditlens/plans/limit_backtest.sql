-- The limit model replayed at each of the 13 Mondays on or before 2026-06-10.
SELECT DATE '{run_date}' AS run_date, id, mc, dot, adjusted_broker_limit_2, unnatural_flag, correction_flag FROM (
{limit_model}
SELECT * FROM recommend
)
