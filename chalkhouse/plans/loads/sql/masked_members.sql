SELECT line_id, uid, ad_id, birthday, email, substr(fullname, 1, 1) || 'xx' AS fullname, iconurl, lastlogin,
    mailaddr, memberlevel, '******' AS password, paymoney,
    CASE WHEN length(phone) >= 11 THEN substr(phone, 1, 3) || '*****' || substr(phone, 8, 4) END AS phone,
    qq, register, regupdatetime, unitname, userip, zipcode, dt, dn
FROM member_records
