SELECT source_table, msg_partition, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
    count(*) AS messages
FROM all_messages
GROUP BY source_table, msg_partition
