SELECT line_id, questionid, parentid, questypeid, quesviewtype, content, answer, analysis, limitminute, score,
    splitscore, status, optnum, lecture, creator, createtime, modifystatus, attanswer, questag, vanalysisaddr,
    difficulty, quesskill, vdeoaddr, dt, dn
FROM question_records
