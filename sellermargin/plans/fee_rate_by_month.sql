-- Fees as a share of GMV per marketplace and month of the order, over all history.
WITH sums AS (
    SELECT o.marketplace_code, DATE_TRUNC('month', o.created_at)::DATE AS month,
           CAST(COALESCE(SUM(l.qty * COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0))), 0) AS DECIMAL(38, 6)) AS gmv,
           CAST(COALESCE(SUM(COALESCE(l.fees_total, 0)), 0) AS DECIMAL(38, 6)) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    GROUP BY 1, 2
)
SELECT marketplace_code, month, gmv, fees,
       CASE WHEN gmv <> 0 THEN CAST(fees AS DOUBLE) / CAST(gmv AS DOUBLE) END AS fee_rate
FROM sums
