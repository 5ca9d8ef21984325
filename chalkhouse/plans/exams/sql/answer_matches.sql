SELECT paperviewid, chapterid, questionid, question_answer, dt, dn, courses, chapters, majors, papers, questions
FROM answer_records
LEFT JOIN (SELECT sitecourseid, dt, dn, count(*) AS courses FROM course_dimension GROUP BY ALL)
    USING (sitecourseid, dt, dn)
LEFT JOIN (SELECT chapterid, questionid, dt, dn, count(*) AS chapters FROM chapter_dimension GROUP BY ALL)
    USING (chapterid, questionid, dt, dn)
LEFT JOIN (SELECT majorid, dt, dn, count(*) AS majors FROM major_dimension GROUP BY ALL) USING (majorid, dt, dn)
LEFT JOIN (SELECT paperviewid, dt, dn, count(*) AS papers FROM paper_dimension GROUP BY ALL)
    USING (paperviewid, dt, dn)
LEFT JOIN (SELECT questionid, dt, dn, count(*) AS questions FROM question_dimension GROUP BY ALL)
    USING (questionid, dt, dn)
