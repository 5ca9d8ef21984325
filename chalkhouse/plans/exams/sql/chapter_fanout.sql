SELECT paperviewid, pointid, sum(copies)::BIGINT AS legacy_rows,
    sum(if(question_answer = 0, copies, 0))::BIGINT AS legacy_wrong,
    sum(if(a.questionid = c.questionid, copies, 0))::BIGINT AS detail_rows, dt, dn
FROM (SELECT *, courses * majors * papers * questions AS copies FROM answer_matches) a
JOIN chapter_dimension c USING (chapterid, dt, dn)
WHERE copies > 0
GROUP BY ALL
