-- Refunds whose own time is in 2024, with their gross value.
SELECT order_id, marketplace_code, line_id, created_at, amount_tax_excl, tax_amount,
       CAST(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0) AS DECIMAL(19, 4)) AS refund_gross
FROM refunds
WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
