-- Pairs of SKUs that share at least two of the orders of 2024.
WITH items AS (
    SELECT DISTINCT order_id, marketplace_code, sku
    FROM order_lines l
    WHERE sku IS NOT NULL AND EXISTS (
        SELECT 1 FROM shop_orders o
        WHERE o.order_id = l.order_id AND o.marketplace_code = l.marketplace_code AND YEAR(o.created_at) = 2024
    )
),
sold AS (
    SELECT sku, COUNT(*) AS orders FROM items GROUP BY sku
),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS orders
    FROM items a JOIN items b ON b.order_id = a.order_id AND b.marketplace_code = a.marketplace_code AND b.sku > a.sku
    GROUP BY ALL HAVING COUNT(*) >= 2
)
SELECT sku_a, sku_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       CAST(p.orders AS DOUBLE) * (SELECT COUNT(DISTINCT (order_id, marketplace_code)) FROM items) / (a.orders * b.orders) AS lift
FROM pairs p JOIN sold a ON a.sku = sku_a JOIN sold b ON b.sku = sku_b
