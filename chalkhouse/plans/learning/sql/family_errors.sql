WITH RECURSIVE q AS (
    SELECT questionid, parentid, dt, dn FROM question_records
    QUALIFY row_number() OVER (PARTITION BY questionid, dt, dn ORDER BY line_id) = 1
),
walks AS (
    SELECT questionid, parentid, dt, dn, [questionid] AS path FROM q
    UNION ALL
    SELECT w.questionid, q.parentid, w.dt, w.dn, list_append(w.path, q.questionid)
    FROM walks w
    JOIN q ON q.questionid = w.parentid AND q.dt = w.dt AND q.dn = w.dn
    WHERE w.parentid <> 0 AND NOT list_contains(w.path, q.questionid)
),
roots AS (
    SELECT questionid, dt, dn, parentid <> 0 AND list_contains(path, parentid) AS has_cycle,
        if(has_cycle, list_min(path[list_position(path, parentid):]), path[-1]) AS root_questionid
    FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY questionid, dt, dn)
)
SELECT root_questionid, count(DISTINCT questionid) AS questions, has_cycle,
    count(*) FILTER (question_answer = 0) AS errcount, count(*) FILTER (question_answer = 1) AS rightcount, dt, dn
FROM roots
LEFT JOIN answer_records USING (questionid, dt, dn)
GROUP BY root_questionid, has_cycle, dt, dn
