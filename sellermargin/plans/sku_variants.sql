-- Normal SKU forms (blanks stripped, lower case) stored in two or more spellings.
WITH spellings AS (
    SELECT sku, COUNT(*) AS n FROM order_lines WHERE sku IS NOT NULL GROUP BY sku
)
SELECT LOWER(TRIM(sku)) AS normal_sku, LIST(sku ORDER BY sku) AS variants, CAST(SUM(n) AS BIGINT) AS lines
FROM spellings
GROUP BY LOWER(TRIM(sku))
HAVING COUNT(*) >= 2
