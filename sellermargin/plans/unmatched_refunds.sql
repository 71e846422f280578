-- Refunds with a NULL line id or no order line of the same three keys.
SELECT r.order_id, r.marketplace_code, r.line_id, r.created_at,
       CAST(COALESCE(r.amount_tax_excl, 0) + COALESCE(r.tax_amount, 0) AS DECIMAL(19, 4)) AS refund_gross,
       CASE WHEN r.line_id IS NULL THEN 'null_line' ELSE 'unknown_line' END AS reason
FROM refunds r
WHERE r.line_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM order_lines l
                  WHERE l.order_id = r.order_id AND l.marketplace_code = r.marketplace_code AND l.line_id = r.line_id)
