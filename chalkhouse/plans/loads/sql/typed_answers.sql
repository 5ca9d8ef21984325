SELECT userid, paperviewid, chapterid, sitecourseid, questionid, majorid, useranswer, istrue, lasttime, opertype,
    paperid, spendtime, score, question_answer, dt, dn
FROM answer_records
