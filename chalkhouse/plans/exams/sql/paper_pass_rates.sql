SELECT paperviewid, paperviewname, count(*) FILTER (score <= 60) AS unpasscount,
    count(*) FILTER (score > 60) AS passcount,
    ((200 * passcount + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(4, 2) AS rate, dt, dn
FROM answer_detail
WHERE score >= 0
GROUP BY paperviewid, paperviewname, dt, dn
HAVING unpasscount > 0 AND passcount > 0
