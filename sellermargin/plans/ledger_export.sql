-- The first 100 rows of the 2024 ledger under the dashboard's headings, with order links.
WITH lines AS (
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
           COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE o.created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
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
),
ledger AS (
    SELECT day, marketplace_code, order_id, line_id, sku, qty,
           CAST(unit_gross_strict AS DECIMAL(19, 4)) AS unit_gross,
           CAST(qty * unit_gross_strict AS DECIMAL(32, 6)) AS line_gmv,
           CAST(refunds AS DECIMAL(38, 6)) AS refunds,
           CAST(fees AS DECIMAL(18, 4)) AS fees
    FROM facts
),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY day DESC NULLS FIRST, order_id DESC NULLS FIRST, line_id DESC NULLS FIRST, marketplace_code ASC NULLS LAST, sku ASC NULLS LAST, qty ASC NULLS LAST, unit_gross ASC NULLS LAST, line_gmv ASC NULLS LAST, refunds ASC NULLS LAST, fees ASC NULLS LAST) AS rn, COUNT(*) OVER () AS total_count
    FROM ledger
)
SELECT n.day AS "Day", n.marketplace_code AS "Marketplace", n.order_id AS "Order #", n.line_id,
       n.sku AS "SKU", n.qty AS "Qty", n.unit_gross AS "Unit (inc VAT)", n.line_gmv AS "Line GMV",
       n.refunds AS "Refunds", n.fees AS "Fees",
       CASE WHEN p.base_url <> '' AND n.order_id <> '' THEN p.base_url || '/mmp/shop/order/' || n.order_id END AS "Order URL",
       CASE WHEN p.base_url <> '' AND n.order_id <> '' THEN p.base_url || '/mmp/shop/order/' || n.order_id END AS "Open"
FROM numbered n
LEFT JOIN portals p ON p.code = UPPER(n.marketplace_code)
WHERE n.rn <= 100
ORDER BY n.rn
