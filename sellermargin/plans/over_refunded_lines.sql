-- Lines whose all-time refunds exceed their strict line GMV.
WITH per_line AS (
    SELECT order_id, marketplace_code, line_id, SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refunds
    FROM refunds WHERE line_id IS NOT NULL
    GROUP BY order_id, marketplace_code, line_id
),
lines AS (
    SELECT l.order_id, l.marketplace_code, l.line_id, l.sku,
           l.qty * COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS line_gmv,
           COALESCE(r.refunds, 0) AS refunds
    FROM order_lines l
    LEFT JOIN per_line r ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
)
SELECT order_id, marketplace_code, line_id, sku, CAST(line_gmv AS DECIMAL(32, 6)) AS line_gmv,
       CAST(refunds AS DECIMAL(38, 4)) AS refunds, CAST(refunds - line_gmv AS DECIMAL(38, 6)) AS excess
FROM lines
WHERE line_gmv IS NOT NULL AND refunds > line_gmv
