SELECT * FROM ad_records QUALIFY row_number() OVER (PARTITION BY adid, dn ORDER BY line_id) = 1
