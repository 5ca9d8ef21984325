SELECT courseid, orderid, coursename, discount, sellmoney, createtime, dt, dn
FROM cart_records
