SELECT uid, websiteid AS siteid, sitename, coalesce(paymoney, 0)::DECIMAL(20, 4) AS paymoney,
    delivered_vip_id AS vip_id, vip_level, first_next_level AS vip_next_level, dt, dn
FROM member_lookups
