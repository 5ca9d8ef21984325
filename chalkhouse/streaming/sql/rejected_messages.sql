SELECT * FROM all_messages WHERE reason IS NOT NULL
