-- Orders as stored.
SELECT order_id, marketplace_code, created_at FROM shop_orders
