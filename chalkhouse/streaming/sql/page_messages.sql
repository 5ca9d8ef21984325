SELECT *,
    CASE WHEN NOT is_object THEN 'not_json'
        WHEN regexp_full_match(last_page_id || ';' || page_id || ';' || next_page_id || ';', '([0-9]{1,18};){3}')
            IS NOT TRUE THEN 'bad_id' END AS reason
FROM page_texts
