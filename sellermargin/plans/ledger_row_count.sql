-- Ledger rows of 2024 before paging: (line, order row) pairs in the window.
SELECT CAST(COUNT(*) AS BIGINT) AS total_count
FROM shop_orders o
JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
WHERE o.created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
