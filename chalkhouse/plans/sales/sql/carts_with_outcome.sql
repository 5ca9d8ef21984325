SELECT c.courseid, s.coursename, s.teacherid, coalesce(c.sellmoney, 0) AS price, c.dt, c.dn,
    EXISTS (FROM course_pay_records p WHERE p.orderid = c.orderid AND p.dt = c.dt AND p.dn = c.dn) AS is_paid
FROM cart_records c
LEFT JOIN (FROM sale_course_records QUALIFY row_number() OVER (PARTITION BY courseid, dt, dn ORDER BY line_id) = 1) s
    USING (courseid, dt, dn)
