SELECT line_id, uid, paymoney, siteid, vip_id, dt, dn
FROM member_pay_records
