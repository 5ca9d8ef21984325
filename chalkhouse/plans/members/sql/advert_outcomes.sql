WITH m AS (FROM member_records QUALIFY row_number() OVER (PARTITION BY uid, dn ORDER BY line_id) = 1),
p AS (SELECT uid, dn, sum(coalesce(paymoney, 0)) AS paid FROM member_pay_records GROUP BY uid, dn),
e AS (SELECT userid AS uid, dn, count(*) AS answered FROM answer_records GROUP BY userid, dn)
SELECT m.ad_id, a.adname, count(*) AS members, count(paid) AS payers,
    coalesce(sum(paid), 0)::DECIMAL(20, 4) AS paymoney, count(answered) AS learners,
    coalesce(sum(answered), 0)::BIGINT AS answers, count(paid + answered) AS paying_learners, m.dn
FROM m
LEFT JOIN p USING (uid, dn)
LEFT JOIN e USING (uid, dn)
LEFT JOIN first_adverts a ON a.adid = m.ad_id AND a.dn = m.dn
GROUP BY m.ad_id, a.adname, m.dn
