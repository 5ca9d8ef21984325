SELECT topic, payload, count(*) AS copies
FROM (
    SELECT 'course_learn' AS topic, line AS payload FROM course_learn_log
    UNION ALL SELECT 'page_topic', payload FROM page_topic
    UNION ALL SELECT 'qz_log', payload FROM quiz_topic
    UNION ALL SELECT 'register_topic', payload FROM register_topic
)
WHERE payload IS NOT NULL
GROUP BY topic, payload
