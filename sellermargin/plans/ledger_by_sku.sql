-- The 2024 ledger for SKU 'SHF-179595' (the filter value stripped of blanks).
WITH lines AS (
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
           COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE o.created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
      AND l.sku = 'SHF-179595'
),
line_refunds AS (
    SELECT order_id, marketplace_code, line_id,
           SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refund_amount
    FROM refunds
    WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
    GROUP BY order_id, marketplace_code, line_id
),
facts AS (
    SELECT l.*, l.qty * l.unit_gross_lenient AS gmv, COALESCE(r.refund_amount, 0) AS refunds
    FROM lines l
    LEFT JOIN line_refunds r
      ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
)
SELECT day, marketplace_code, order_id, line_id, sku, qty,
       CAST(unit_gross_strict AS DECIMAL(19, 4)) AS unit_gross,
       CAST(qty * unit_gross_strict AS DECIMAL(32, 6)) AS line_gmv,
       CAST(refunds AS DECIMAL(38, 6)) AS refunds,
       CAST(fees AS DECIMAL(18, 4)) AS fees
FROM facts
