SELECT line_id, uid, appkey, appregurl, bdp_uuid, createtime, isranreg, regsource,
    CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat'
        ELSE 'other' END AS regsourcename,
    websiteid, dt, dn
FROM regtype_records
