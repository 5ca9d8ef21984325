WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY start_time) AS period, max(start_time) OVER () AS newest
    FROM pay_history
)
SELECT * EXCLUDE (period, newest),
    CASE WHEN start_time < newest THEN 'closed' WHEN period > 1 THEN 'continued' ELSE 'first' END AS change_kind
FROM numbered
WHERE newest IN (start_time, end_time)
