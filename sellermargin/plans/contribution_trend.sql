-- Contribution by day, 2024, one column per marketplace code present in the window
-- (for these tables: HBX, JNT, KLN, MRV, OWR, PQS, QZX, TDL and hbx, in binary order).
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
daily AS (
    SELECT marketplace_code, day,
           CAST(SUM(gmv) AS DECIMAL(38, 6)) AS gmv,
           CAST(SUM(refunds) AS DECIMAL(38, 6)) AS refunds,
           CAST(SUM(fees) AS DECIMAL(38, 6)) AS fees,
           CAST(SUM(gmv) - SUM(refunds) - SUM(fees) AS DECIMAL(38, 6)) AS contribution
    FROM facts
    GROUP BY marketplace_code, day
)
SELECT day,
       CAST(COALESCE(SUM(CASE WHEN marketplace_code = 'HBX' THEN contribution END), 0) AS DECIMAL(38, 6)) AS "HBX",
       CAST(COALESCE(SUM(CASE WHEN marketplace_code = 'JNT' THEN contribution END), 0) AS DECIMAL(38, 6)) AS "JNT",
       CAST(COALESCE(SUM(CASE WHEN marketplace_code = 'KLN' THEN contribution END), 0) AS DECIMAL(38, 6)) AS "KLN",
       CAST(COALESCE(SUM(CASE WHEN marketplace_code = 'MRV' THEN contribution END), 0) AS DECIMAL(38, 6)) AS "MRV",
       CAST(COALESCE(SUM(CASE WHEN marketplace_code = 'OWR' THEN contribution END), 0) AS DECIMAL(38, 6)) AS "OWR",
       CAST(COALESCE(SUM(CASE WHEN marketplace_code = 'PQS' THEN contribution END), 0) AS DECIMAL(38, 6)) AS "PQS",
       CAST(COALESCE(SUM(CASE WHEN marketplace_code = 'QZX' THEN contribution END), 0) AS DECIMAL(38, 6)) AS "QZX",
       CAST(COALESCE(SUM(CASE WHEN marketplace_code = 'TDL' THEN contribution END), 0) AS DECIMAL(38, 6)) AS "TDL",
       CAST(COALESCE(SUM(CASE WHEN marketplace_code = 'hbx' THEN contribution END), 0) AS DECIMAL(38, 6)) AS "hbx"
FROM daily
GROUP BY day
ORDER BY day
