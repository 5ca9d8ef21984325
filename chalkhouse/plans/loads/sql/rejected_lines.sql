SELECT feed, line_id, reason, line
FROM (
    FROM member_checked
    UNION ALL BY NAME FROM regtype_checked
    UNION ALL BY NAME FROM member_pay_checked
    UNION ALL BY NAME FROM ad_checked
    UNION ALL BY NAME FROM website_checked
    UNION ALL BY NAME FROM vip_level_checked
    UNION ALL BY NAME FROM sale_course_checked
    UNION ALL BY NAME FROM course_pay_checked
    UNION ALL BY NAME FROM course_learn_checked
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
WHERE reason IS NOT NULL
