SELECT 'register_topic' AS source_table, msg_partition, msg_offset, reason, payload FROM register_messages
UNION ALL SELECT 'page_topic', msg_partition, msg_offset, reason, payload FROM page_messages
UNION ALL SELECT 'quiz_topic', msg_partition, msg_offset, reason, payload FROM quiz_messages
