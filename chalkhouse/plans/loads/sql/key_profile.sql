SELECT feed, json_key, count(*) AS lines_with_key,
    count(*) FILTER (texts[list_position(keys, json_key)] IS NULL) AS null_values,
    any_value(objects) - count(*) AS lines_without_key
FROM (
    SELECT feed, keys, texts, objects, unnest(list_distinct(keys)) AS json_key
    FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS objects FROM warehouse_json_lines WHERE is_object)
)
GROUP BY feed, json_key
