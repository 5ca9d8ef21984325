SELECT c.courseid, s.coursename, s.status, s.pointlistid, s.majorid, s.chapterid, s.chaptername, s.edusubjectid,
    s.edusubjectname, s.teacherid, s.teachername, s.coursemanager, s.money, c.orderid, c.discount AS cart_discount,
    c.sellmoney, c.createtime AS cart_createtime, p.discount AS pay_discount, p.paymoney,
    p.createtime AS pay_createtime, c.dt, c.dn
FROM cart_records c
LEFT JOIN sale_course_records s USING (courseid, dt, dn)
LEFT JOIN course_pay_records p USING (orderid, dt, dn)
