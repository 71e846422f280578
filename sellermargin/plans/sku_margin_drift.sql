-- SKUs that earned over 1 less per unit in 2024 than in 2023.
WITH line_refunds AS (
    SELECT order_id, marketplace_code, line_id, YEAR(created_at) AS year,
           SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refunds
    FROM refunds GROUP BY ALL
),
years AS (
    SELECT l.marketplace_code, l.sku, YEAR(o.created_at) AS year, CAST(SUM(l.qty) AS DECIMAL(38, 2)) AS units,
           CAST(SUM(l.qty * COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)))
                - SUM(COALESCE(r.refunds, 0)) - SUM(COALESCE(l.fees_total, 0)) AS DOUBLE) / NULLIF(SUM(l.qty), 0) AS per_unit
    FROM order_lines l
    JOIN shop_orders o ON o.order_id = l.order_id AND o.marketplace_code = l.marketplace_code
    LEFT JOIN line_refunds r
      ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id AND r.year = YEAR(o.created_at)
    GROUP BY ALL
)
SELECT c.marketplace_code, c.sku, b.units AS base_units, c.units, b.per_unit AS base_per_unit, c.per_unit, b.per_unit - c.per_unit AS fall
FROM years b
JOIN years c ON c.marketplace_code = b.marketplace_code AND c.sku IS NOT DISTINCT FROM b.sku AND b.year = 2023 AND c.year = 2024
WHERE b.per_unit - c.per_unit > 1
