-- From each marketplace's contribution of 2023 to that of 2024, SKU by SKU.
WITH line_refunds AS (
    SELECT order_id, marketplace_code, line_id, YEAR(created_at) AS year,
           SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refunds
    FROM refunds GROUP BY ALL
),
lines AS (
    SELECT l.marketplace_code, l.sku, YEAR(o.created_at) AS year, COALESCE(l.qty, 0) AS u,
           COALESCE(l.qty * COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)), 0) AS g,
           COALESCE(r.refunds, 0) AS r, COALESCE(l.fees_total, 0) AS f
    FROM order_lines l
    JOIN shop_orders o ON o.order_id = l.order_id AND o.marketplace_code = l.marketplace_code AND YEAR(o.created_at) IN (2023, 2024)
    LEFT JOIN line_refunds r
      ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id AND r.year = YEAR(o.created_at)
),
skus AS (
    SELECT marketplace_code, sku,
           SUM(CASE year WHEN 2023 THEN u ELSE 0 END) AS u0, SUM(CASE year WHEN 2024 THEN u ELSE 0 END) AS u1,
           SUM(CASE year WHEN 2023 THEN g ELSE 0 END) AS g0, SUM(CASE year WHEN 2024 THEN g ELSE 0 END) AS g1,
           SUM(CASE year WHEN 2023 THEN r ELSE 0 END) AS r0, SUM(CASE year WHEN 2024 THEN r ELSE 0 END) AS r1,
           SUM(CASE year WHEN 2023 THEN f ELSE 0 END) AS f0, SUM(CASE year WHEN 2024 THEN f ELSE 0 END) AS f1
    FROM lines GROUP BY ALL
),
factors AS (
    SELECT *, g0 - r0 - f0 AS c0, g1 - r1 - f1 AS c1, CASE WHEN u0 > 0 AND u1 > 0 THEN CAST(u1 AS DOUBLE) / CAST(u0 AS DOUBLE) END AS k
    FROM skus
)
SELECT marketplace_code, CAST(SUM(c0) AS DECIMAL(38, 6)) AS base_contribution,
       COALESCE(SUM(k * c0 - c0), 0) AS volume_effect, COALESCE(SUM(g1 - k * g0), 0) AS price_effect,
       COALESCE(SUM(k * r0 - r1), 0) AS refund_effect, COALESCE(SUM(k * f0 - f1), 0) AS fee_effect,
       CAST(SUM(CASE WHEN k IS NULL THEN c1 - c0 ELSE 0 END) AS DOUBLE) AS range_effect,
       CAST(SUM(c1) AS DECIMAL(38, 6)) AS contribution
FROM factors GROUP BY marketplace_code
