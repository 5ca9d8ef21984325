SELECT a.userid, a.courseid, count(*)::INTEGER AS place, a.pointid, a.qz_sum AS attempts, a.mastery_rate
FROM quiz_mastery a
JOIN quiz_mastery b USING (userid, courseid)
WHERE (b.qz_count * b.qz_istrue * a.qz_sum, b.pointid) <= (a.qz_count * a.qz_istrue * b.qz_sum, a.pointid)
GROUP BY a.userid, a.courseid, a.pointid, a.qz_sum, a.mastery_rate
HAVING place <= 3
