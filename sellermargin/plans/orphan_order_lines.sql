-- Order lines with no order of the same order id and marketplace code.
SELECT l.order_id, l.marketplace_code, l.line_id, l.sku
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id AND o.marketplace_code = l.marketplace_code)
