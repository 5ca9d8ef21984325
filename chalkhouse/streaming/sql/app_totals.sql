SELECT app_name, count(*) AS total FROM register_messages WHERE reason IS NULL GROUP BY app_name
