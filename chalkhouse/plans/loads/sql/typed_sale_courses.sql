SELECT line_id, courseid, coursename, status, pointlistid, majorid, chapterid, chaptername, edusubjectid,
    edusubjectname, teacherid, teachername, coursemanager, money, dt, dn
FROM sale_course_records
