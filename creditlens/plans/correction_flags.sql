-- New debtors with little paid history, per debtor of the weekly model input.
{limit_model}
SELECT id, invoice_count, invoice_amount, correction_flag FROM flags
