SELECT v.paperviewid, v.paperid, v.paperviewname, v.paperparam, v.openstatus, v.explainurl, v.iscontest,
    v.contesttime, v.conteststarttime, v.contestendtime, v.contesttimelimit, v.dayiid, v.status,
    v.creator AS paper_view_creator, v.createtime AS paper_view_createtime, v.paperviewcatid, v.modifystatus,
    v.description, v.paperuse, v.paperdifficult, v.testreport, v.paperuseshow, l.centerid, l.sequence, c.centername,
    c.centeryear, c.centertype, c.provideuser, c.centerviewtype, c.stage, p.papercatid, p.courseid, p.paperyear,
    p.suitnum, p.papername, p.totalscore, p.chapterid, p.chapterlistid, v.dt, v.dn
FROM paper_view_records v
JOIN paper_records p USING (paperid, dt, dn)
LEFT JOIN center_paper_records l USING (paperviewid, dt, dn)
LEFT JOIN center_records c USING (centerid, dt, dn)
