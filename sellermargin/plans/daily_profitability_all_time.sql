-- Daily profitability over the whole history: every order and refund counts.
WITH lines AS (
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
           COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE TRUE
),
line_refunds AS (
    SELECT order_id, marketplace_code, line_id,
           SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refund_amount
    FROM refunds
    
    GROUP BY order_id, marketplace_code, line_id
),
facts AS (
    SELECT l.*, l.qty * l.unit_gross_lenient AS gmv, COALESCE(r.refund_amount, 0) AS refunds
    FROM lines l
    LEFT JOIN line_refunds r
      ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
)
SELECT marketplace_code, day,
       CAST(SUM(gmv) AS DECIMAL(38, 6)) AS gmv,
       CAST(SUM(refunds) AS DECIMAL(38, 6)) AS refunds,
       CAST(SUM(fees) AS DECIMAL(38, 6)) AS fees,
       CAST(SUM(gmv) - SUM(refunds) - SUM(fees) AS DECIMAL(38, 6)) AS contribution
FROM facts
GROUP BY marketplace_code, day
ORDER BY day, marketplace_code
