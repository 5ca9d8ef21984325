SELECT *, string_split(rtrim(payload, chr(9)), chr(9)) AS fields, try_cast(fields[1] AS BIGINT) AS userid,
    try_cast(fields[2] AS BIGINT) AS courseid, try_cast(fields[3] AS BIGINT) AS pointid,
    CASE WHEN len(fields) IS DISTINCT FROM 6 THEN 'field_count'
        WHEN NOT regexp_matches(payload, '^([0-9]{1,18}\t){3}') THEN 'bad_id' END AS reason
FROM quiz_topic
