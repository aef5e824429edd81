-- Debtors whose first approval falls in the year before 2026-06-10.
{limit_model}
SELECT debtor_id, first_approved_date FROM first_inv
