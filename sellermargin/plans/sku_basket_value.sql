-- Per marketplace and SKU in 2024: its own contribution and that of the other lines in its baskets.
WITH line_refunds AS (
    SELECT order_id, marketplace_code, line_id, SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refunds
    FROM refunds WHERE YEAR(created_at) = 2024
    GROUP BY ALL
),
lines AS (
    SELECT l.order_id, l.marketplace_code, l.sku,
           l.qty * COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS gmv,
           COALESCE(r.refunds, 0) + COALESCE(l.fees_total, 0) AS costs
    FROM order_lines l
    JOIN shop_orders o ON o.order_id = l.order_id AND o.marketplace_code = l.marketplace_code AND YEAR(o.created_at) = 2024
    LEFT JOIN line_refunds r ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
),
own AS (
    SELECT marketplace_code, sku, COUNT(DISTINCT order_id) AS baskets, SUM(gmv) - SUM(costs) AS contribution
    FROM lines WHERE sku IS NOT NULL GROUP BY ALL
),
others AS (
    SELECT held.marketplace_code, held.sku, SUM(COALESCE(l.gmv, 0) - l.costs) AS companions
    FROM (SELECT DISTINCT order_id, marketplace_code, sku FROM lines WHERE sku IS NOT NULL) held
    JOIN lines l ON l.order_id = held.order_id AND l.marketplace_code = held.marketplace_code AND l.sku IS DISTINCT FROM held.sku
    GROUP BY ALL
)
SELECT marketplace_code, sku, baskets, CAST(contribution AS DECIMAL(38, 6)) AS contribution,
       CAST(COALESCE(companions, 0) AS DECIMAL(38, 6)) AS companion_contribution
FROM own LEFT JOIN others USING (marketplace_code, sku)
