-- The seller-portal link of every distinct order (portal found by the upper-cased code).
SELECT o.marketplace_code, o.order_id, CASE WHEN p.base_url <> '' AND o.order_id <> '' THEN p.base_url || '/mmp/shop/order/' || o.order_id END AS order_url
FROM (SELECT DISTINCT marketplace_code, order_id FROM shop_orders) o
LEFT JOIN portals p ON p.code = UPPER(o.marketplace_code)
