-- Ledger rows of 2024 and the number of 100-row pages (at least 1).
SELECT CAST(COUNT(*) AS BIGINT) AS total_count, CAST(GREATEST(1, CEIL(COUNT(*) / 100.0)) AS BIGINT) AS max_page
FROM shop_orders o
JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
WHERE o.created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
