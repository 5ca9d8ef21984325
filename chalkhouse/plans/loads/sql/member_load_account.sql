SELECT feed, coalesce(reason, 'loaded') AS status, if(reason IS NULL, dt, NULL) AS dt,
    if(reason IS NULL, dn, NULL) AS dn, count(*) AS row_count
FROM (
    FROM member_checked
    UNION ALL BY NAME FROM regtype_checked
    UNION ALL BY NAME FROM member_pay_checked
    UNION ALL BY NAME FROM ad_checked
    UNION ALL BY NAME FROM website_checked
    UNION ALL BY NAME FROM vip_level_checked
)
GROUP BY 1, 2, 3, 4
