SELECT line_id, orderid, discount, paymoney, createtime, dt, dn
FROM course_pay_records
