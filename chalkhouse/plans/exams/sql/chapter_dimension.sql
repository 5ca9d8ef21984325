SELECT c.chapterid, c.chapterlistid, c.chaptername, c.sequence, c.showstatus, c.status, c.creator AS chapter_creator,
    c.createtime AS chapter_createtime, c.courseid AS chapter_courseid, c.chapternum, l.chapterallnum, c.outchapterid,
    l.chapterlistname, p.pointid, q.questionid, q.questype, p.pointname, p.pointyear, p.chapter, p.excisenum,
    p.pointlistid, p.pointdescribe, p.pointlevel, p.typelist, p.score AS point_score, p.thought, p.remid,
    p.pointnamelist, p.typelistids, p.pointlist, dt, dn
FROM chapter_records c
JOIN chapter_list_records l USING (chapterlistid, dt, dn)
JOIN point_records p USING (chapterid, dt, dn)
JOIN point_question_records q USING (pointid, dt, dn)
