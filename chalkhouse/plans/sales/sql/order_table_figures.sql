SELECT feed, dt, dn, count(*) AS row_count, count(DISTINCT orderid) AS order_count,
    sum(amount)::DECIMAL(20, 4) AS amount, min(createtime) AS first_createtime, max(createtime) AS last_createtime
FROM (
    SELECT 'cart' AS feed, dt, dn, orderid, sellmoney AS amount, createtime FROM cart_records
    UNION ALL SELECT 'course_pay', dt, dn, orderid, paymoney, createtime FROM course_pay_records
)
GROUP BY feed, dt, dn
