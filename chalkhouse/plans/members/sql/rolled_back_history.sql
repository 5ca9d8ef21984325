SELECT * REPLACE (lead(start_time, 1, '9999-12-31') OVER days AS end_time),
    lead(start_time, 1, '9999-12-31') OVER days <> h.end_time AS reopened
FROM pay_history h
WHERE start_time < '2019-07-20'
WINDOW days AS (PARTITION BY uid, dn ORDER BY start_time)
