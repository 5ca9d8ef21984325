SELECT s.sitecourseid, s.siteid, s.courseid, s.sitecoursename, s.coursechapter, s.sequence, s.status,
    s.creator AS sitecourse_creator, s.createtime AS sitecourse_createtime, s.helppaperstatus, s.servertype,
    s.boardid, s.showstatus, c.majorid, c.coursename, c.isadvc, c.chapterlistid, c.pointlistid, e.courseeduid,
    e.edusubjectid, dt, dn
FROM site_course_records s
JOIN course_records c USING (courseid, dt, dn)
JOIN course_subject_records e USING (courseid, dt, dn)
