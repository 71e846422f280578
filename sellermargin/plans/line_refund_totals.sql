-- All-time refund total and count per line key (NULL line ids skipped).
SELECT order_id, marketplace_code, line_id,
       CAST(SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS DECIMAL(38, 4)) AS refund_amount,
       CAST(COUNT(*) AS BIGINT) AS refund_count
FROM refunds
WHERE line_id IS NOT NULL
GROUP BY order_id, marketplace_code, line_id
