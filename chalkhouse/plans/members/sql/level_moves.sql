SELECT old.vip_level AS from_level, new.vip_level AS to_level, count(*) AS members,
    sum(new.paymoney - old.paymoney)::DECIMAL(20, 4) AS paymoney, replace(new.start_time, '-', '') AS dt, new.dn
FROM pay_history old
JOIN pay_history new ON new.uid = old.uid AND new.dn = old.dn AND new.start_time = old.end_time
GROUP BY ALL
