SELECT questionid, count(*) FILTER (user_question_answer = 0) AS errcount,
    count(*) FILTER (user_question_answer = 1) AS rightcount,
    ((200 * errcount + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(4, 2) AS rate, dt, dn
FROM answer_detail
WHERE user_question_answer IN (0, 1)
GROUP BY questionid, dt, dn
HAVING errcount > 0 AND rightcount > 0
