-- One count per known data problem.
SELECT 'orphan_lines' AS "check", CAST(COUNT(*) AS BIGINT) AS count FROM order_lines l
 WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id AND o.marketplace_code = l.marketplace_code)
UNION ALL
SELECT 'orders_without_lines', CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT order_id, marketplace_code FROM shop_orders) o
 WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code)
UNION ALL
SELECT 'repeated_order_rows', CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, marketplace_code FROM shop_orders)) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'repeated_line_rows', CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, marketplace_code, line_id FROM order_lines)) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'unmatched_refunds', CAST(COUNT(*) AS BIGINT) FROM refunds r
 WHERE r.line_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_lines l
   WHERE l.order_id = r.order_id AND l.marketplace_code = r.marketplace_code AND l.line_id = r.line_id)
UNION ALL
SELECT 'null_qty_lines', CAST(COUNT(*) AS BIGINT) FROM order_lines WHERE qty IS NULL
UNION ALL
SELECT 'strict_gross_null_lines', CAST(COUNT(*) AS BIGINT) FROM order_lines
 WHERE price_tax_incl IS NULL AND (price_tax_excl IS NULL OR tax_amount IS NULL)
UNION ALL
SELECT 'unknown_code_orders', CAST(COUNT(*) AS BIGINT) FROM shop_orders WHERE marketplace_code NOT IN (SELECT code FROM marketplaces)
UNION ALL
SELECT 'refunds_before_order', CAST(COUNT(*) AS BIGINT) FROM refunds r
 JOIN shop_orders o ON o.order_id = r.order_id AND o.marketplace_code = r.marketplace_code
 WHERE r.created_at < o.created_at
