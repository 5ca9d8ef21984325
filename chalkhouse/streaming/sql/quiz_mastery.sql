SELECT userid, courseid, pointid, count(*) AS qz_sum, count(DISTINCT fields[4]) AS qz_count,
    count(*) FILTER (fields[5] = '1') AS qz_istrue, qz_istrue::DOUBLE / qz_sum AS correct_rate,
    qz_count::DOUBLE / 30 * correct_rate AS mastery_rate, min(fields[6]) AS createtime
FROM quiz_messages
WHERE reason IS NULL
GROUP BY userid, courseid, pointid
