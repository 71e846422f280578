-- Refunds of 2024 summed per line key (NULL line ids never match).
SELECT order_id, marketplace_code, line_id,
       CAST(SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS DECIMAL(38, 4)) AS refund_amount
FROM refunds
WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01' AND line_id IS NOT NULL
GROUP BY order_id, marketplace_code, line_id
