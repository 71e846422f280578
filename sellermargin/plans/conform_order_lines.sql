-- Order lines as stored.
SELECT order_id, marketplace_code, line_id, sku, qty, price_tax_excl, price_tax_incl, tax_amount, shipping_price, fees_total
FROM order_lines
