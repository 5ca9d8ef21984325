WITH addresses AS (
    SELECT ip, count(*) AS visits, [try_cast(part AS BIGINT) FOR part IN string_split(ip, '.')] AS o,
        CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(o) <= 255
            THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS ip_number
    FROM page_events
    GROUP BY ip
)
SELECT ip, ip_number, start_ip, nullif(split_part(region_text, '|', 1), '') AS country,
    nullif(split_part(region_text, '|', 3), '') AS province, nullif(split_part(region_text, '|', 4), '') AS city, visits
FROM addresses
LEFT JOIN ip_ranges ON ip_number BETWEEN start_ip AND end_ip
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY start_ip DESC) = 1
