WITH c AS (
    SELECT orderid, dn, count(*) AS n, sum(coalesce(sellmoney, 0)) - sum(coalesce(discount, 0)) AS total,
        list(dt) AS days
    FROM cart_records WHERE orderid IS NOT NULL GROUP BY orderid, dn
),
p AS (
    SELECT orderid, dn, count(*) AS n, sum(coalesce(paymoney, 0)) AS total, list(dt) AS days
    FROM course_pay_records WHERE orderid IS NOT NULL GROUP BY orderid, dn
)
SELECT orderid, dn, coalesce(c.n, 0) AS cart_rows, coalesce(p.n, 0) AS pay_rows,
    coalesce(c.total, 0)::DECIMAL(20, 4) AS due, coalesce(p.total, 0)::DECIMAL(20, 4) AS paid,
    CASE WHEN c.n IS NULL THEN 'no_cart' WHEN p.n IS NULL THEN 'unpaid' WHEN p.total = c.total THEN 'settled'
        WHEN p.total < c.total THEN 'underpaid' ELSE 'overpaid' END AS status,
    len([d FOR d IN coalesce(p.days, []) IF NOT list_contains(coalesce(c.days, []), d)]) AS off_day_payments
FROM c FULL JOIN p USING (orderid, dn)
