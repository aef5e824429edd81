-- Paid invoices created in the last year, per debtor.
{limit_model}
SELECT debtor_id, invoice_count, invoice_amount FROM paid
