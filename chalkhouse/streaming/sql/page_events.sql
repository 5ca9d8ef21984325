SELECT msg_partition, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, coalesce(uid, '') AS uid,
    coalesce(app_id, '') AS app_id, coalesce(device_id, '') AS device_id, coalesce(ip, '') AS ip,
    coalesce(last_page_id, '') AS last_page_id, coalesce(page_id, '') AS page_id,
    coalesce(next_page_id, '') AS next_page_id
FROM page_texts
WHERE is_object
