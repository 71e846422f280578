-- Refund rows occurring more than once (NULLs equal), with their copies.
SELECT order_id, marketplace_code, line_id, created_at, amount_tax_excl, tax_amount, CAST(COUNT(*) AS BIGINT) AS copies
FROM refunds
GROUP BY order_id, marketplace_code, line_id, created_at, amount_tax_excl, tax_amount
HAVING COUNT(*) >= 2
