-- Order marketplace codes without a usable portal, with their order row counts.
SELECT o.marketplace_code,
       CASE WHEN p.code IS NULL THEN 'no_portal' ELSE 'empty_base_url' END AS reason,
       CAST(o.order_rows AS BIGINT) AS order_rows
FROM (SELECT marketplace_code, COUNT(*) AS order_rows FROM shop_orders GROUP BY marketplace_code) o
LEFT JOIN portals p ON p.code = UPPER(o.marketplace_code)
WHERE p.code IS NULL OR p.base_url IS NULL OR p.base_url = ''
