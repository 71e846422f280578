-- Each marketplace in 2024 against the equally long window before it (2022-12-31 to 2023-12-31).
WITH cur AS (
    SELECT marketplace_code,
           CAST(COALESCE(SUM(gmv), 0) AS DECIMAL(38, 6)) AS gmv,
           CAST(COALESCE(SUM(gmv), 0) - COALESCE(SUM(refunds), 0) - COALESCE(SUM(fees), 0) AS DECIMAL(38, 6)) AS contribution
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
    GROUP BY marketplace_code
),
prior AS (
    SELECT marketplace_code,
           CAST(COALESCE(SUM(gmv), 0) AS DECIMAL(38, 6)) AS gmv,
           CAST(COALESCE(SUM(gmv), 0) - COALESCE(SUM(refunds), 0) - COALESCE(SUM(fees), 0) AS DECIMAL(38, 6)) AS contribution
    FROM (WITH lines AS (
              SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.order_id, l.line_id, l.sku, l.qty,
                     COALESCE(l.price_tax_incl, l.price_tax_excl + l.tax_amount) AS unit_gross_strict,
                     COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS unit_gross_lenient,
                     COALESCE(l.fees_total, 0) AS fees
              FROM shop_orders o
              JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
              WHERE o.created_at >= TIMESTAMP '2022-12-31' AND o.created_at < TIMESTAMP '2024-01-01'
          ),
          line_refunds AS (
              SELECT order_id, marketplace_code, line_id,
                     SUM(COALESCE(amount_tax_excl, 0) + COALESCE(tax_amount, 0)) AS refund_amount
              FROM refunds
              WHERE created_at >= TIMESTAMP '2022-12-31' AND created_at < TIMESTAMP '2024-01-01'
              GROUP BY order_id, marketplace_code, line_id
          ),
          facts AS (
              SELECT l.*, l.qty * l.unit_gross_lenient AS gmv, COALESCE(r.refund_amount, 0) AS refunds
              FROM lines l
              LEFT JOIN line_refunds r
                ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
          )
          SELECT * FROM facts)
    GROUP BY marketplace_code
)
SELECT COALESCE(c.marketplace_code, p.marketplace_code) AS marketplace_code,
       COALESCE(c.gmv, 0) AS gmv, COALESCE(p.gmv, 0) AS prior_gmv,
       COALESCE(c.contribution, 0) AS contribution, COALESCE(p.contribution, 0) AS prior_contribution
FROM cur c FULL OUTER JOIN prior p ON p.marketplace_code = c.marketplace_code
