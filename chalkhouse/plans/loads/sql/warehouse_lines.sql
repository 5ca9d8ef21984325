SELECT feed, line FROM catalog_log
UNION ALL SELECT 'member', line FROM member_log
UNION ALL SELECT 'regtype', line FROM regtype_log
UNION ALL SELECT 'member_pay', line FROM member_pay_log
UNION ALL SELECT 'course_pay', line FROM course_pay_log
