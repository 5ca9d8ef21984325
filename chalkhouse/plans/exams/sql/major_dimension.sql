SELECT m.majorid, m.businessid, m.siteid, m.majorname, m.shortname, m.status, m.sequence, m.creator AS major_creator,
    m.createtime AS major_createtime, b.businessname, s.sitename, s.domain, s.multicastserver, s.templateserver,
    s.multicastgateway, s.multicastport, dt, dn
FROM major_records m
JOIN exam_site_records s USING (siteid, dt, dn)
JOIN business_records b USING (businessid, dt, dn)
