-- Order codes missing from the marketplace list (exact case), with counts and time span.
SELECT marketplace_code, CAST(COUNT(*) AS BIGINT) AS order_rows,
       MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at
FROM shop_orders
WHERE marketplace_code NOT IN (SELECT code FROM marketplaces)
GROUP BY marketplace_code
