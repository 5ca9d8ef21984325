SELECT *, string_split(rtrim(payload, chr(9)), chr(9)) AS fields,
    CASE fields[2] WHEN '1' THEN 'pc' WHEN '2' THEN 'APP' WHEN '3' THEN 'other' END AS app_name,
    CASE WHEN len(fields) IS DISTINCT FROM 3 THEN 'field_count' WHEN app_name IS NULL THEN 'unknown_app' END AS reason
FROM register_topic
