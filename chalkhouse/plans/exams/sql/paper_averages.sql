SELECT paperviewid, paperviewname,
    try_cast(sign(scores) * ((2 * abs(scores) + scored) // (2 * scored)) * 0.1 AS DECIMAL(4, 1)) AS avgscore,
    try_cast(sign(times) * ((2 * abs(times) + timed) // (2 * timed)) * 0.1 AS DECIMAL(10, 1)) AS avgspendtime, dt, dn
FROM (
    SELECT paperviewid, paperviewname, dt, dn, sum((score * 10)::BIGINT) AS scores, nullif(count(score), 0) AS scored,
        sum(spendtime) * 10 AS times, count(*) AS timed
    FROM answer_detail
    GROUP BY ALL
)
