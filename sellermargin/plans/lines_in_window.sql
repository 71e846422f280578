-- Order lines whose order falls in 2024, with the order's time.
SELECT l.order_id, l.marketplace_code, l.line_id, o.created_at, l.sku, l.qty,
       l.price_tax_excl, l.price_tax_incl, l.tax_amount, l.shipping_price, l.fees_total
FROM shop_orders o
JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
WHERE o.created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
