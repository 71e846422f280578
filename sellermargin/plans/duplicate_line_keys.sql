-- Line keys on two or more rows, with the number of distinct full rows.
WITH versions AS (
    SELECT order_id, marketplace_code, line_id, COUNT(*) AS n
    FROM order_lines
    GROUP BY order_id, marketplace_code, line_id, sku, qty, price_tax_excl, price_tax_incl, tax_amount, shipping_price, fees_total
)
SELECT order_id, marketplace_code, line_id, CAST(SUM(n) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS distinct_versions
FROM versions
GROUP BY order_id, marketplace_code, line_id
HAVING SUM(n) >= 2
