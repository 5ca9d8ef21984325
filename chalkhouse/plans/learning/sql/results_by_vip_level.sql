SELECT p.dt IS NOT NULL AS has_paid, p.vip_level, count(*) AS answers,
    count(*) FILTER (a.question_answer = 1) AS right_answers, count(DISTINCT a.userid) AS learners, a.dt, a.dn
FROM answer_records a
ASOF LEFT JOIN payment_days p ON p.uid = a.userid AND p.dn = a.dn AND p.dt <= a.dt
GROUP BY ALL
