-- Refunds as stored.
SELECT order_id, marketplace_code, line_id, created_at, amount_tax_excl, tax_amount FROM refunds
