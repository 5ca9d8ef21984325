SELECT p.uid, p.dn, p.dt, strftime(strptime(p.dt, '%Y%m%d'), '%Y-%m-%d') AS start_time,
    sum(coalesce(p.paymoney, 0))::DECIMAL(20, 4) AS day_paymoney, max(v.vip_level) AS vip_level
FROM member_pay_records p
JOIN first_vip_levels v USING (vip_id, dn)
GROUP BY p.uid, p.dn, p.dt
