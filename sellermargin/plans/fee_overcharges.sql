-- Lines of 2024 charged over a penny more than the median fee rate of their marketplace and SKU.
WITH lines AS (
    SELECT l.marketplace_code, l.order_id, l.line_id, CAST(o.created_at AS DATE) AS day, l.sku,
           CAST(l.qty * COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS DECIMAL(32, 6)) AS line_gmv,
           l.fees_total AS fees
    FROM order_lines l
    JOIN shop_orders o ON o.order_id = l.order_id AND o.marketplace_code = l.marketplace_code
    WHERE YEAR(o.created_at) = 2024 AND l.sku IS NOT NULL AND l.fees_total IS NOT NULL
),
usual AS (
    SELECT marketplace_code, sku, MEDIAN(CAST(fees AS DOUBLE) / CAST(line_gmv AS DOUBLE)) AS usual_rate
    FROM lines WHERE line_gmv > 0
    GROUP BY marketplace_code, sku
)
SELECT marketplace_code, order_id, line_id, day, sku, line_gmv, fees, usual_rate, fees - usual_rate * line_gmv AS overcharge
FROM lines JOIN usual USING (marketplace_code, sku)
WHERE line_gmv > 0 AND fees - usual_rate * line_gmv > 0.01
