SELECT uid, (sum(day_paymoney) OVER days)::DECIMAL(20, 4) AS paymoney, vip_level, start_time,
    lead(start_time, 1, '9999-12-31') OVER days AS end_time, dn, day_paymoney
FROM payment_days
WINDOW days AS (PARTITION BY uid, dn ORDER BY start_time)
