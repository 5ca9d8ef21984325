SELECT line_id, pointid, courseid, pointname, pointyear, chapter, creator, createtime, status, modifystatus,
    excisenum, pointlistid, chapterid, sequece, pointdescribe, pointlevel, typelist, score, thought, remid,
    pointnamelist, typelistids, pointlist, dt, dn
FROM point_records
