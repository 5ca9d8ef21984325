SELECT userid, paperviewid, paperviewname, chaptername, pointname, sitecoursename, coursename, majorname, shortname,
    papername, score, dense_rank() OVER (PARTITION BY paperviewid, dt ORDER BY score DESC)::INTEGER AS rk, dt, dn
FROM answer_detail
WHERE score IS NOT NULL
QUALIFY rk <= 3
