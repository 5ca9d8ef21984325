SELECT paperviewid, paperviewname,
    CASE WHEN score < 0 THEN NULL WHEN score <= 20 THEN '0-20' WHEN score <= 40 THEN '20-40'
        WHEN score <= 60 THEN '40-60' WHEN score <= 80 THEN '60-80' WHEN score <= 100 THEN '80-100'
    END AS score_segment,
    string_agg(userid::VARCHAR, ',' ORDER BY userid::VARCHAR) AS userids, dt, dn
FROM answer_detail
GROUP BY ALL
