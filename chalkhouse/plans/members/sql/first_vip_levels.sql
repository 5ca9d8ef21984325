SELECT * FROM vip_level_records QUALIFY row_number() OVER (PARTITION BY vip_id, dn ORDER BY line_id) = 1
