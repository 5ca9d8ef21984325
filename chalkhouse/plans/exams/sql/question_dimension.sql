SELECT q.* EXCLUDE (line_id, dt, dn), t.viewtypename, t.description, t.papertypename, t.remark, t.splitscoretype,
    q.dt, q.dn
FROM question_records q
JOIN question_type_records t ON t.questypeid = q.questypeid AND t.dt = q.dt AND t.dn = q.dn
