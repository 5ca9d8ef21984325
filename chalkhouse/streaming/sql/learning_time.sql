SELECT report, dim_value, count(*) AS plays, count(DISTINCT userId) AS learners,
    sum(pe - ps)::DECIMAL(38, 0) AS played_seconds, sum(te - ts)::DECIMAL(38, 0) AS clock_millis
FROM (
    SELECT *, unnest(['chapterId', 'cwareId', 'edutypeId', 'subjectId', 'sourceType']) AS report,
        unnest([chapterId::TEXT, cwareId::TEXT, edutypeId::TEXT, subjectId::TEXT, sourceType]) AS dim_value
    FROM course_learn_records
    WHERE 0 <= ps AND ps < pe AND 0 < ts AND ts <= te
)
GROUP BY report, dim_value
