SELECT feed, 'loaded' AS status, dt, dn, count(*) AS row_count, sum(amount)::DECIMAL(20, 4) AS amount
FROM (
    SELECT 'sale_course' AS feed, dt, dn, money AS amount FROM sale_course_records
    UNION ALL SELECT 'cart', dt, dn, sellmoney FROM cart_records
    UNION ALL SELECT 'course_pay', dt, dn, paymoney FROM course_pay_records
)
GROUP BY feed, dt, dn
UNION ALL
SELECT feed, reason, NULL, NULL, count(*), NULL
FROM (FROM sale_course_checked UNION ALL BY NAME FROM cart_checked UNION ALL BY NAME FROM course_pay_checked)
WHERE reason IS NOT NULL
GROUP BY feed, reason
