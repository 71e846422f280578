-- Product-limit estimate of the share of order lines refunded by each age in days.
WITH today AS (
    SELECT CAST(MAX(created_at) AS DATE) AS last FROM shop_orders
),
firsts AS (
    SELECT order_id, marketplace_code, line_id, MIN(CAST(created_at AS DATE)) AS refunded_on
    FROM refunds WHERE CAST(created_at AS DATE) <= (SELECT last FROM today)
    GROUP BY ALL
),
lines AS (
    SELECT o.marketplace_code, (SELECT last FROM today) - CAST(o.created_at AS DATE) AS watched,
           GREATEST(f.refunded_on - CAST(o.created_at AS DATE), 0) AS refund_age, f.refunded_on IS NOT NULL AS refunded
    FROM order_lines l
    JOIN shop_orders o ON o.order_id = l.order_id AND o.marketplace_code = l.marketplace_code
    LEFT JOIN firsts f ON f.order_id = l.order_id AND f.marketplace_code = l.marketplace_code AND f.line_id = l.line_id
),
ages AS (
    SELECT marketplace_code, refund_age AS age, COUNT(*) AS refunded FROM lines WHERE refunded GROUP BY ALL
),
spells AS (
    SELECT marketplace_code, watched, CASE WHEN refunded THEN refund_age END AS refund_age, COUNT(*) AS lines FROM lines GROUP BY ALL
),
risk AS (
    SELECT a.marketplace_code, a.age, a.refunded, SUM(s.lines) AS at_risk
    FROM ages a
    JOIN spells s ON s.marketplace_code = a.marketplace_code AND s.watched >= a.age AND COALESCE(s.refund_age, a.age) >= a.age
    GROUP BY ALL
)
SELECT marketplace_code, CAST(age AS INTEGER) AS age, CAST(at_risk AS BIGINT) AS at_risk, refunded,
       1 - PRODUCT(1 - refunded / at_risk) OVER (PARTITION BY marketplace_code ORDER BY age) AS refunded_share
FROM risk
