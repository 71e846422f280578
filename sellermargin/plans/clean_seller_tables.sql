-- Rows that clean seller tables leave out: conflicting keys, then lines and refunds left without their owner.
WITH o AS (
    SELECT *, COUNT(*) AS copies FROM shop_orders GROUP BY ALL
),
o_judged AS (
    SELECT *, COUNT(*) OVER (PARTITION BY order_id, marketplace_code) > 1 AS conflict FROM o
),
l AS (
    SELECT *, COUNT(*) AS copies FROM order_lines GROUP BY ALL
),
l_judged AS (
    SELECT *,
           CASE WHEN COUNT(*) OVER (PARTITION BY order_id, marketplace_code, line_id) > 1 THEN 'line_conflict'
                WHEN (order_id, marketplace_code) NOT IN (SELECT (order_id, marketplace_code) FROM o_judged WHERE NOT conflict) THEN 'no_order'
           END AS reason
    FROM l
),
r AS (
    SELECT *, COUNT(*) AS copies FROM refunds GROUP BY ALL
)
SELECT 'shop_orders' AS source, order_id, marketplace_code, CAST(NULL AS VARCHAR) AS line_id, 'order_conflict' AS reason, copies
FROM o_judged WHERE conflict
UNION ALL
SELECT 'order_lines', order_id, marketplace_code, line_id, reason, copies FROM l_judged WHERE reason IS NOT NULL
UNION ALL
SELECT 'refunds', order_id, marketplace_code, line_id, 'no_line', copies
FROM r
WHERE NOT EXISTS (
    SELECT 1 FROM l_judged k
    WHERE k.reason IS NULL AND k.order_id = r.order_id AND k.marketplace_code = r.marketplace_code AND k.line_id = r.line_id
)
