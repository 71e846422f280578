-- Runs of successive lines of a marketplace's SKU at the same unit price.
WITH lines AS (
    SELECT l.marketplace_code, l.sku, o.created_at, l.qty,
           CAST(COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS DECIMAL(19, 4)) AS unit_gross
    FROM order_lines l
    JOIN shop_orders o ON o.order_id = l.order_id AND o.marketplace_code = l.marketplace_code
    WHERE l.sku IS NOT NULL
),
changes AS (
    SELECT *, unit_gross IS DISTINCT FROM LAG(unit_gross) OVER (PARTITION BY marketplace_code, sku ORDER BY created_at, unit_gross) AS changed
    FROM lines WHERE unit_gross IS NOT NULL
),
periods AS (
    SELECT *, COUNT(*) FILTER (WHERE changed) OVER (
        PARTITION BY marketplace_code, sku ORDER BY created_at, unit_gross ROWS UNBOUNDED PRECEDING
    ) AS period
    FROM changes
)
SELECT marketplace_code, sku, unit_gross, MIN(created_at) AS first_sold, MAX(created_at) AS last_sold,
       COUNT(*) AS lines, CAST(SUM(COALESCE(qty, 0)) AS DECIMAL(38, 2)) AS units
FROM periods GROUP BY marketplace_code, sku, unit_gross, period
