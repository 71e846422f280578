-- Refunds so far and still expected per order month, from how refunds of older months grew with age.
WITH today AS (
    SELECT MAX(DATE_TRUNC('month', created_at)) AS last FROM shop_orders
),
cells AS (
    SELECT o.marketplace_code, DATE_TRUNC('month', o.created_at) AS month,
           GREATEST(DATE_DIFF('month', o.created_at, r.created_at), 0) AS age,
           COALESCE(r.amount_tax_excl, 0) + COALESCE(r.tax_amount, 0) AS amount
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    JOIN refunds r ON r.order_id = l.order_id AND r.marketplace_code = l.marketplace_code AND r.line_id = l.line_id
    WHERE DATE_TRUNC('month', r.created_at) <= (SELECT last FROM today)
),
months AS (
    SELECT DISTINCT marketplace_code, DATE_TRUNC('month', created_at) AS month,
           DATE_DIFF('month', created_at, (SELECT last FROM today)) AS oldest
    FROM shop_orders
),
ages AS (
    SELECT UNNEST(RANGE(1 + (SELECT MAX(oldest) FROM months))) AS age
),
triangle AS (
    SELECT m.marketplace_code, m.month, m.oldest, a.age,
           (SELECT COALESCE(SUM(amount), 0) FROM cells c
            WHERE c.marketplace_code = m.marketplace_code AND c.month = m.month AND c.age <= a.age) AS refunded
    FROM months m JOIN ages a ON a.age <= m.oldest
),
growth AS (
    SELECT t.marketplace_code, t.age,
           CASE WHEN SUM(t.refunded) = 0 THEN 1 ELSE CAST(SUM(n.refunded) AS DOUBLE) / CAST(SUM(t.refunded) AS DOUBLE) END AS factor
    FROM triangle t
    JOIN triangle n ON n.marketplace_code = t.marketplace_code AND n.month = t.month AND n.age = t.age + 1
    GROUP BY t.marketplace_code, t.age
),
estimate AS (
    SELECT t.marketplace_code, CAST(t.month AS DATE) AS month, CAST(t.refunded AS DECIMAL(38, 4)) AS refunded,
           t.refunded * COALESCE((SELECT PRODUCT(factor) FROM growth g WHERE g.marketplace_code = t.marketplace_code AND g.age >= t.age), 1) AS expected
    FROM triangle t WHERE t.age = t.oldest
)
SELECT marketplace_code, month, refunded, expected, expected - refunded AS outstanding FROM estimate
