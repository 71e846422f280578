-- The last order day and the 30 days before it, clipped to the first order day.
SELECT GREATEST(CAST(MAX(created_at) AS DATE) - 30, CAST(MIN(created_at) AS DATE)) AS start_date,
       CAST(MAX(created_at) AS DATE) AS end_date
FROM shop_orders
HAVING MAX(created_at) IS NOT NULL
