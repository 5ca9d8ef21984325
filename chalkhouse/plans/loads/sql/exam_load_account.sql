SELECT feed, coalesce(reason, 'loaded') AS status, if(reason IS NULL, dt, NULL) AS dt,
    if(reason IS NULL, dn, NULL) AS dn, count(*) AS row_count
FROM (
    FROM answer_checked
    UNION ALL BY NAME FROM site_course_checked
    UNION ALL BY NAME FROM course_checked
    UNION ALL BY NAME FROM course_subject_checked
    UNION ALL BY NAME FROM chapter_checked
    UNION ALL BY NAME FROM chapter_list_checked
    UNION ALL BY NAME FROM point_checked
    UNION ALL BY NAME FROM point_question_checked
    UNION ALL BY NAME FROM major_checked
    UNION ALL BY NAME FROM exam_site_checked
    UNION ALL BY NAME FROM business_checked
    UNION ALL BY NAME FROM paper_view_checked
    UNION ALL BY NAME FROM center_paper_checked
    UNION ALL BY NAME FROM center_checked
    UNION ALL BY NAME FROM paper_checked
    UNION ALL BY NAME FROM question_checked
    UNION ALL BY NAME FROM question_type_checked
)
GROUP BY 1, 2, 3, 4
