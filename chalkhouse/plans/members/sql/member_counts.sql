SELECT report, dim_value, count(*) AS num, dt, dn
FROM member_wide
UNPIVOT INCLUDE NULLS (dim_value FOR report IN (appregurl, sitename, regsourcename, adname, memberlevel, vip_level))
GROUP BY report, dim_value, dt, dn
