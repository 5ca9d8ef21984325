SELECT paperviewid, paperviewname, try_cast(max(score) AS DECIMAL(4, 1)) AS maxscore,
    try_cast(min(score) AS DECIMAL(4, 1)) AS minscore, dt, dn
FROM answer_detail
GROUP BY ALL
