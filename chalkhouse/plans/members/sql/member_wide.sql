SELECT * EXCLUDE (websiteid, delivered_vip_id, first_next_level) FROM member_lookups
