WITH v AS (
    SELECT device_id, make_timestamp(epoch_us(arrived_at)) AS seen, strftime(seen, '%Y%m%d') AS dt,
        try_cast(page_id AS BIGINT) AS page
    FROM page_messages
    WHERE reason IS NULL AND device_id <> ''
),
one AS (FROM v WHERE page = 1),
two AS (FROM v SEMI JOIN one e ON e.device_id = v.device_id AND e.dt = v.dt AND e.seen < v.seen WHERE page = 2),
three AS (FROM v SEMI JOIN two e ON e.device_id = v.device_id AND e.dt = v.dt AND e.seen < v.seen WHERE page = 3)
SELECT dt, page::INTEGER AS step, page AS page_id, devices,
    ((200 * devices + earlier) // (2 * earlier) * 0.01)::DECIMAL(4, 2) AS rate
FROM (
    SELECT dt, page, count(DISTINCT device_id) AS devices, lag(devices) OVER (PARTITION BY dt ORDER BY page) AS earlier
    FROM (FROM one UNION ALL FROM two UNION ALL FROM three)
    GROUP BY dt, page
)
