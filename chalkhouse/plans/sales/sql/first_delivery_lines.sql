SELECT feed, delivery_id, line_id, line
FROM delivery_lines
JOIN (SELECT feed, min(delivery_id) AS delivery_id FROM deliveries GROUP BY feed, file_name) USING (delivery_id)
