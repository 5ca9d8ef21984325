WITH records(feed, fields) AS (
    SELECT 'site_course', to_json(r) FROM site_course_records r
    UNION ALL SELECT 'course', to_json(r) FROM course_records r
    UNION ALL SELECT 'course_subject', to_json(r) FROM course_subject_records r
    UNION ALL SELECT 'chapter', to_json(r) FROM chapter_records r
    UNION ALL SELECT 'chapter_list', to_json(r) FROM chapter_list_records r
    UNION ALL SELECT 'point', to_json(r) FROM point_records r
    UNION ALL SELECT 'point_question', to_json(r) FROM point_question_records r
    UNION ALL SELECT 'major', to_json(r) FROM major_records r
    UNION ALL SELECT 'exam_site', to_json(r) FROM exam_site_records r
    UNION ALL SELECT 'business', to_json(r) FROM business_records r
    UNION ALL SELECT 'paper_view', to_json(r) FROM paper_view_records r
    UNION ALL SELECT 'center_paper', to_json(r) FROM center_paper_records r
    UNION ALL SELECT 'center', to_json(r) FROM center_records r
    UNION ALL SELECT 'paper', to_json(r) FROM paper_records r
    UNION ALL SELECT 'question', to_json(r) FROM question_records r
    UNION ALL SELECT 'question_type', to_json(r) FROM question_type_records r
),
cells AS (
    SELECT feed, field, fields ->> field AS cell, json_type(fields, field) = 'VARCHAR' AS is_text
    FROM (SELECT *, unnest(json_keys(fields)) AS field FROM records)
    WHERE field <> 'line_id'
)
SELECT feed, field, count(cell) AS filled, count(DISTINCT cell) AS distinct_values,
    min(cell) FILTER (is_text) AS min_text, max(cell) FILTER (is_text) AS max_text,
    sum(if(is_text, NULL, cell)::DECIMAL(38, 1)) AS total
FROM cells
GROUP BY feed, field
