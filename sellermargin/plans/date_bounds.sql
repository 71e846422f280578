-- First and last order time over all orders.
SELECT MIN(created_at) AS min_dt, MAX(created_at) AS max_dt FROM shop_orders
