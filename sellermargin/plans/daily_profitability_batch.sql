-- Daily profitability of the standard filter sets, each computed on its own.
SELECT 'all' AS filter_id, marketplace_code, day,
       CAST(SUM(gmv) AS DECIMAL(38, 6)) AS gmv,
       CAST(SUM(refunds) AS DECIMAL(38, 6)) AS refunds,
       CAST(SUM(fees) AS DECIMAL(38, 6)) AS fees,
       CAST(SUM(gmv) - SUM(refunds) - SUM(fees) AS DECIMAL(38, 6)) AS contribution
FROM (WITH lines AS (
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
           COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE o.created_at >= TIMESTAMP '2024-01-01' AND o.created_at < TIMESTAMP '2025-01-01'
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
      SELECT * FROM facts)
GROUP BY marketplace_code, day
UNION ALL
SELECT 'q1' AS filter_id, marketplace_code, day,
       CAST(SUM(gmv) AS DECIMAL(38, 6)) AS gmv,
       CAST(SUM(refunds) AS DECIMAL(38, 6)) AS refunds,
       CAST(SUM(fees) AS DECIMAL(38, 6)) AS fees,
       CAST(SUM(gmv) - SUM(refunds) - SUM(fees) AS DECIMAL(38, 6)) AS contribution
FROM (WITH lines AS (
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
           COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE o.created_at >= TIMESTAMP '2024-01-01' AND o.created_at < TIMESTAMP '2024-04-01'
),
line_refunds AS (
    SELECT order_id, marketplace_code, line_id,
           SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refund_amount
    FROM refunds
    WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2024-04-01'
    GROUP BY order_id, marketplace_code, line_id
),
facts AS (
    SELECT l.*, l.qty * l.unit_gross_lenient AS gmv, COALESCE(r.refund_amount, 0) AS refunds
    FROM lines l
    LEFT JOIN line_refunds r
      ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
)
      SELECT * FROM facts)
GROUP BY marketplace_code, day
UNION ALL
SELECT 'q2' AS filter_id, marketplace_code, day,
       CAST(SUM(gmv) AS DECIMAL(38, 6)) AS gmv,
       CAST(SUM(refunds) AS DECIMAL(38, 6)) AS refunds,
       CAST(SUM(fees) AS DECIMAL(38, 6)) AS fees,
       CAST(SUM(gmv) - SUM(refunds) - SUM(fees) AS DECIMAL(38, 6)) AS contribution
FROM (WITH lines AS (
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
           COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE o.created_at >= TIMESTAMP '2024-04-01' AND o.created_at < TIMESTAMP '2024-07-01'
),
line_refunds AS (
    SELECT order_id, marketplace_code, line_id,
           SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refund_amount
    FROM refunds
    WHERE created_at >= TIMESTAMP '2024-04-01' AND created_at < TIMESTAMP '2024-07-01'
    GROUP BY order_id, marketplace_code, line_id
),
facts AS (
    SELECT l.*, l.qty * l.unit_gross_lenient AS gmv, COALESCE(r.refund_amount, 0) AS refunds
    FROM lines l
    LEFT JOIN line_refunds r
      ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
)
      SELECT * FROM facts)
GROUP BY marketplace_code, day
UNION ALL
SELECT 'q3' AS filter_id, marketplace_code, day,
       CAST(SUM(gmv) AS DECIMAL(38, 6)) AS gmv,
       CAST(SUM(refunds) AS DECIMAL(38, 6)) AS refunds,
       CAST(SUM(fees) AS DECIMAL(38, 6)) AS fees,
       CAST(SUM(gmv) - SUM(refunds) - SUM(fees) AS DECIMAL(38, 6)) AS contribution
FROM (WITH lines AS (
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
           COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE o.created_at >= TIMESTAMP '2024-07-01' AND o.created_at < TIMESTAMP '2024-10-01'
),
line_refunds AS (
    SELECT order_id, marketplace_code, line_id,
           SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refund_amount
    FROM refunds
    WHERE created_at >= TIMESTAMP '2024-07-01' AND created_at < TIMESTAMP '2024-10-01'
    GROUP BY order_id, marketplace_code, line_id
),
facts AS (
    SELECT l.*, l.qty * l.unit_gross_lenient AS gmv, COALESCE(r.refund_amount, 0) AS refunds
    FROM lines l
    LEFT JOIN line_refunds r
      ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
)
      SELECT * FROM facts)
GROUP BY marketplace_code, day
UNION ALL
SELECT 'q4' AS filter_id, marketplace_code, day,
       CAST(SUM(gmv) AS DECIMAL(38, 6)) AS gmv,
       CAST(SUM(refunds) AS DECIMAL(38, 6)) AS refunds,
       CAST(SUM(fees) AS DECIMAL(38, 6)) AS fees,
       CAST(SUM(gmv) - SUM(refunds) - SUM(fees) AS DECIMAL(38, 6)) AS contribution
FROM (WITH lines AS (
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
           COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE o.created_at >= TIMESTAMP '2024-10-01' AND o.created_at < TIMESTAMP '2025-01-01'
),
line_refunds AS (
    SELECT order_id, marketplace_code, line_id,
           SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refund_amount
    FROM refunds
    WHERE created_at >= TIMESTAMP '2024-10-01' AND created_at < TIMESTAMP '2025-01-01'
    GROUP BY order_id, marketplace_code, line_id
),
facts AS (
    SELECT l.*, l.qty * l.unit_gross_lenient AS gmv, COALESCE(r.refund_amount, 0) AS refunds
    FROM lines l
    LEFT JOIN line_refunds r
      ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
)
      SELECT * FROM facts)
GROUP BY marketplace_code, day
UNION ALL
SELECT 'selected_marketplaces' AS filter_id, marketplace_code, day,
       CAST(SUM(gmv) AS DECIMAL(38, 6)) AS gmv,
       CAST(SUM(refunds) AS DECIMAL(38, 6)) AS refunds,
       CAST(SUM(fees) AS DECIMAL(38, 6)) AS fees,
       CAST(SUM(gmv) - SUM(refunds) - SUM(fees) AS DECIMAL(38, 6)) AS contribution
FROM (WITH lines AS (
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
           COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE o.created_at >= TIMESTAMP '2024-01-01' AND o.created_at < TIMESTAMP '2025-01-01'
      AND o.marketplace_code IN ('HBX', 'KLN')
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
      SELECT * FROM facts)
GROUP BY marketplace_code, day
UNION ALL
SELECT 'focus_sku' AS filter_id, marketplace_code, day,
       CAST(SUM(gmv) AS DECIMAL(38, 6)) AS gmv,
       CAST(SUM(refunds) AS DECIMAL(38, 6)) AS refunds,
       CAST(SUM(fees) AS DECIMAL(38, 6)) AS fees,
       CAST(SUM(gmv) - SUM(refunds) - SUM(fees) AS DECIMAL(38, 6)) AS contribution
FROM (WITH lines AS (
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
           COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
           COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
           COALESCE(l.fees_total, 0) AS fees
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE o.created_at >= TIMESTAMP '2024-01-01' AND o.created_at < TIMESTAMP '2025-01-01'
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
      SELECT * FROM facts)
GROUP BY marketplace_code, day
