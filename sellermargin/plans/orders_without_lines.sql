-- Distinct order keys with no order line, and their earliest time.
SELECT o.order_id, o.marketplace_code, MIN(o.created_at) AS first_created_at
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code)
GROUP BY o.order_id, o.marketplace_code
