-- Active debtors onboarded in the year before 2026-06-10.
{limit_model}
SELECT id, created_at FROM onboarded
