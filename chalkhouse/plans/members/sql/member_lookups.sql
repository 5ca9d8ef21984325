WITH m AS (FROM masked_members QUALIFY row_number() OVER (PARTITION BY uid, dn, dt ORDER BY line_id) = 1),
r AS (FROM named_registrations QUALIFY row_number() OVER (PARTITION BY uid, dn ORDER BY line_id) = 1),
s AS (FROM website_records QUALIFY row_number() OVER (PARTITION BY siteid, dn ORDER BY line_id) = 1),
p AS (
    SELECT pay.uid, pay.dn, pay.vip_id AS delivered_vip_id, v.vip_id, v.next_level AS first_next_level,
        v.max_free, v.min_free, v.operator, sum(pay.paymoney) OVER payer AS paymoney,
        max(v.vip_level) OVER payer AS vip_level, min(v.start_time) OVER payer AS start_time,
        max(v.end_time) OVER payer AS end_time, max(v.last_modify_time) OVER payer AS last_modify_time,
        max(v.next_level) OVER payer AS next_level
    FROM member_pay_records pay
    LEFT JOIN first_vip_levels v ON v.vip_id = pay.vip_id AND v.dn = pay.dn
    WINDOW payer AS (PARTITION BY pay.uid, pay.dn)
    QUALIFY pay.line_id = min(pay.line_id) OVER payer
)
SELECT m.uid, m.ad_id, m.fullname, m.iconurl, m.lastlogin, m.mailaddr, m.memberlevel, m.password,
    p.paymoney::DECIMAL(20, 4) AS paymoney, m.phone, m.qq, m.register, m.regupdatetime, m.unitname, m.userip,
    m.zipcode, r.appkey, r.appregurl, r.bdp_uuid, r.createtime AS reg_createtime, r.isranreg, r.regsource,
    r.regsourcename, a.adname, s.siteid, s.sitename, s.siteurl, s."delete" AS site_delete,
    s.createtime AS site_createtime, s.creator AS site_creator, p.vip_id, p.vip_level,
    p.start_time AS vip_start_time, p.end_time AS vip_end_time, p.last_modify_time AS vip_last_modify_time,
    p.max_free AS vip_max_free, p.min_free AS vip_min_free, p.next_level AS vip_next_level,
    p.operator AS vip_operator, m.dt, m.dn, r.websiteid, p.delivered_vip_id, p.first_next_level
FROM m
LEFT JOIN r ON r.uid = m.uid AND r.dn = m.dn
LEFT JOIN first_adverts a ON a.adid = m.ad_id AND a.dn = m.dn
LEFT JOIN s ON s.siteid = r.websiteid AND s.dn = m.dn
LEFT JOIN p ON p.uid = m.uid AND p.dn = m.dn
