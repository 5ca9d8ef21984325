WITH timed AS (SELECT *, try_cast(fields[3] AS TIMESTAMP) AS own_time FROM register_messages WHERE reason IS NULL)
SELECT make_timestamp((epoch_us(own_time) // 6000000 - back) * 6000000) AS window_start,
    window_start + INTERVAL 60 SECOND AS window_end, app_name, count(*) AS num
FROM (
    SELECT *, unnest(range(10)) AS back
    FROM timed
    WHERE strftime(own_time, '%Y-%m-%d %H:%M:%S') = fields[3] AND epoch_us(arrived_at) - epoch_us(own_time) <= 600000000
)
GROUP BY window_start, app_name
