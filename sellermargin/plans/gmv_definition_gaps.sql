-- Lines whose strict unit gross (NULL when a part is missing) differs from the lenient one.
SELECT order_id, marketplace_code, line_id, sku, qty,
       CAST(COALESCE(price_tax_incl, price_tax_excl + tax_amount) AS DECIMAL(19, 4)) AS unit_gross_strict,
       CAST(COALESCE(price_tax_incl, COALESCE(price_tax_excl, 0) + COALESCE(tax_amount, 0)) AS DECIMAL(19, 4)) AS unit_gross_lenient
FROM order_lines
WHERE price_tax_incl IS NULL AND (price_tax_excl IS NULL OR tax_amount IS NULL)
