-- Each (refund, order row) pair of the same order where the refund comes first.
SELECT r.order_id, r.marketplace_code, r.line_id, r.created_at AS refund_created_at, o.created_at AS order_created_at,
       CAST((EPOCH_US(o.created_at) - EPOCH_US(r.created_at)) // 1000000 AS BIGINT) AS lead_seconds
FROM refunds r
JOIN shop_orders o ON o.order_id = r.order_id AND o.marketplace_code = r.marketplace_code
WHERE r.created_at < o.created_at
