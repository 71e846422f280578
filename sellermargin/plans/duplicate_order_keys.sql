-- Order keys on two or more rows.
SELECT order_id, marketplace_code, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT created_at) AS BIGINT) AS distinct_times,
       MIN(created_at) AS min_created_at, MAX(created_at) AS max_created_at
FROM shop_orders
GROUP BY order_id, marketplace_code
HAVING COUNT(*) >= 2
