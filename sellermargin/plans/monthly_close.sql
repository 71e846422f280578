-- Months closed for the first time: each month's gain in the totals to date.
WITH months AS (
    SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(created_at)), date_trunc('month', MAX(created_at)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM shop_orders
),
lines AS (
    SELECT l.order_id, l.marketplace_code, l.line_id, CAST(date_trunc('month', o.created_at) AS DATE) AS ordered,
           COALESCE(l.qty * COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)), 0) AS gmv,
           COALESCE(l.fees_total, 0) AS fees
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id AND o.marketplace_code = l.marketplace_code
),
sold AS (
    SELECT marketplace_code, ordered, SUM(gmv) AS gmv, SUM(fees) AS fees FROM lines GROUP BY ALL
),
refunded AS (
    SELECT l.marketplace_code, l.ordered, CAST(date_trunc('month', r.created_at) AS DATE) AS month,
           SUM(COALESCE(r.amount_tax_excl, 0) + COALESCE(r.tax_amount, 0)) AS refunds
    FROM lines l JOIN refunds r ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
    GROUP BY ALL
),
sales_to_date AS (
    SELECT s.marketplace_code, m.month, SUM(s.gmv) AS gmv, SUM(s.fees) AS fees
    FROM months m JOIN sold s ON s.ordered <= m.month GROUP BY ALL
),
refunds_to_date AS (
    SELECT r.marketplace_code, m.month, SUM(r.refunds) AS refunds
    FROM months m JOIN refunded r ON r.ordered <= m.month AND r.month <= m.month GROUP BY ALL
),
totals AS (
    SELECT s.marketplace_code, s.month, s.gmv, COALESCE(r.refunds, 0) AS refunds, s.fees
    FROM sales_to_date s LEFT JOIN refunds_to_date r ON r.marketplace_code = s.marketplace_code AND r.month = s.month
),
gains AS (
    SELECT marketplace_code, month, gmv - COALESCE(LAG(gmv) OVER w, 0) AS gmv, refunds - COALESCE(LAG(refunds) OVER w, 0) AS refunds,
           fees - COALESCE(LAG(fees) OVER w, 0) AS fees
    FROM totals WINDOW w AS (PARTITION BY marketplace_code ORDER BY month)
)
SELECT marketplace_code, month, CAST(gmv AS DECIMAL(38, 6)) AS gmv, CAST(refunds AS DECIMAL(38, 6)) AS refunds,
       CAST(fees AS DECIMAL(38, 6)) AS fees, CAST(gmv - refunds - fees AS DECIMAL(38, 6)) AS contribution
FROM gains
