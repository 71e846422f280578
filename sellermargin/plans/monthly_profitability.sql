-- Profitability per marketplace and calendar month, each month its own window:
-- a refund counts only for orders of its own month.
WITH lines AS (
    SELECT o.marketplace_code, DATE_TRUNC('month', o.created_at)::DATE AS month, l.order_id, l.line_id, l.qty,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
),
line_refunds AS (
    SELECT order_id, marketplace_code, line_id, DATE_TRUNC('month', created_at)::DATE AS month,
           SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refund_amount
    FROM refunds
    GROUP BY 1, 2, 3, 4
),
facts AS (
    SELECT l.marketplace_code, l.month, l.qty * l.unit_gross AS gmv, COALESCE(r.refund_amount, 0) AS refunds, l.fees
    FROM lines l
    LEFT JOIN line_refunds r ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code
                             AND r.line_id = l.line_id AND r.month = l.month
)
SELECT marketplace_code, month,
       CAST(SUM(gmv) AS DECIMAL(38, 6)) AS gmv,
       CAST(SUM(refunds) AS DECIMAL(38, 6)) AS refunds,
       CAST(SUM(fees) AS DECIMAL(38, 6)) AS fees,
       CAST(SUM(gmv) - SUM(refunds) - SUM(fees) AS DECIMAL(38, 6)) AS contribution
FROM facts
GROUP BY marketplace_code, month
