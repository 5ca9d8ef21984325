SELECT 'page_counts' AS result_table, * FROM page_counts
UNION ALL BY NAME SELECT 'province_totals' AS result_table, * FROM province_totals
UNION ALL BY NAME SELECT 'point_mastery' AS result_table, * FROM quiz_mastery
