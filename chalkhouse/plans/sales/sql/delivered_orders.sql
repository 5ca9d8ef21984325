SELECT orderid, count(is_cart) AS cart_rows, count(*) - count(is_cart) AS pay_rows,
    sum(sellmoney)::DECIMAL(20, 4) AS sellmoney, sum(paymoney)::DECIMAL(20, 4) AS paymoney,
    min(delivery_id) AS first_delivery, max(delivery_id) AS last_delivery, dt, dn
FROM (
    SELECT *, true AS is_cart FROM delivered_cart_records
    UNION ALL BY NAME SELECT * FROM delivered_course_pay_records
)
GROUP BY orderid, dt, dn
