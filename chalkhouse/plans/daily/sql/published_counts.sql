SELECT layer, content, dt, dn, sum(coalesce(copies, 1))::BIGINT AS row_count
FROM (
    SELECT 'dwd' AS layer, feed AS content, dt, dn FROM record_places
    UNION ALL BY NAME SELECT DISTINCT 'dws' AS layer, 'member_wide' AS content, dt, dn, uid FROM member_records
    UNION ALL BY NAME
    SELECT 'dws' AS layer, 'answer_detail' AS content, dt, dn,
        courses * chapters * majors * papers * questions AS copies
    FROM answer_matches
    WHERE copies > 0
    UNION ALL BY NAME SELECT DISTINCT 'ads' AS layer, 'member_levels' AS content, dt, dn, memberlevel FROM member_wide
    UNION ALL BY NAME SELECT 'ads' AS layer, 'paper_averages' AS content, dt, dn FROM paper_averages
)
GROUP BY layer, content, dt, dn
