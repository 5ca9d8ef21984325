SELECT a.userid, a.paperviewid, a.chapterid, a.sitecourseid, a.questionid, a.majorid, a.useranswer, a.istrue,
    a.lasttime, a.opertype, a.spendtime, a.score, a.question_answer AS user_question_answer,
    s.siteid, s.courseid, s.sitecoursename, s.coursechapter, s.sequence AS course_sequence,
    s.status AS course_status, s.sitecourse_creator AS course_creator, s.sitecourse_createtime AS course_createtime,
    s.helppaperstatus, s.servertype, s.boardid, s.showstatus, s.coursename, s.isadvc, s.courseeduid, s.edusubjectid,
    c.chapterlistid, c.chaptername, c.chapternum, c.chapterallnum, c.outchapterid, c.chapterlistname, c.pointid,
    c.questype, c.pointname, c.pointyear, c.chapter, c.excisenum, c.pointlistid, c.pointdescribe, c.pointlevel,
    c.typelist, c.point_score, c.thought, c.remid, c.pointnamelist, c.typelistids, c.pointlist,
    m.businessid, m.majorname, m.shortname, m.status AS major_status, m.sequence AS major_sequence, m.major_creator,
    m.major_createtime, m.businessname, m.sitename, m.domain, m.multicastserver, m.templateserver,
    m.multicastgateway, m.multicastport,
    p.paperid, p.paperviewname, p.paperparam, p.openstatus, p.explainurl, p.iscontest, p.contesttime,
    p.conteststarttime, p.contestendtime, p.contesttimelimit, p.dayiid, p.status AS paper_status,
    p.paper_view_creator, p.paper_view_createtime, p.paperviewcatid, p.modifystatus, p.description, p.paperuse,
    p.testreport, p.centerid, p.sequence AS paper_sequence, p.centername, p.centeryear, p.centertype, p.provideuser,
    p.centerviewtype, p.stage AS paper_stage, p.papercatid, p.paperyear, p.suitnum, p.papername, p.totalscore,
    q.parentid AS question_parentid, q.questypeid, q.quesviewtype, q.content AS question_content,
    q.answer AS question_answer, q.analysis AS question_analysis, q.limitminute AS question_limitminute,
    q.splitscore, q.lecture, q.creator AS question_creator, q.createtime AS question_createtime,
    q.modifystatus AS question_modifystatus, q.attanswer AS question_attanswer, q.questag AS question_questag,
    q.vanalysisaddr AS question_vanalysisaddr, q.difficulty AS question_difficulty, q.quesskill, q.vdeoaddr,
    q.description AS question_description, q.splitscoretype AS question_splitscoretype, a.dt, a.dn
FROM answer_records a
-- Each key is one text, so that DuckDB doesn't first join the dimensions to each other by day and tenant.
JOIN course_dimension s ON concat_ws('/', s.sitecourseid, s.dt, s.dn) = concat_ws('/', a.sitecourseid, a.dt, a.dn)
JOIN chapter_dimension c
    ON concat_ws('/', c.chapterid, c.questionid, c.dt, c.dn) = concat_ws('/', a.chapterid, a.questionid, a.dt, a.dn)
JOIN major_dimension m ON concat_ws('/', m.majorid, m.dt, m.dn) = concat_ws('/', a.majorid, a.dt, a.dn)
JOIN paper_dimension p ON concat_ws('/', p.paperviewid, p.dt, p.dn) = concat_ws('/', a.paperviewid, a.dt, a.dn)
JOIN question_dimension q ON concat_ws('/', q.questionid, q.dt, q.dn) = concat_ws('/', a.questionid, a.dt, a.dn)
