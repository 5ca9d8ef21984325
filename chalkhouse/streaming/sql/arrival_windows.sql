SELECT make_timestamp((epoch_us(arrived_at) // 6000000 - back) * 6000000) AS window_start,
    window_start + INTERVAL 60 SECOND AS window_end, app_name, count(*) AS num
FROM (SELECT *, unnest(range(10)) AS back FROM register_messages WHERE reason IS NULL)
GROUP BY window_start, app_name
