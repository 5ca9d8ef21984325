SELECT dt, dn, count(DISTINCT member) AS member_rows, count(payer) AS history_rows,
    coalesce(sum(copies), 0)::BIGINT AS answer_rows, count(is_sale) AS sale_rows
FROM (
    SELECT dt, dn, uid AS member FROM member_records
    UNION ALL BY NAME SELECT dt, dn, uid AS payer FROM payment_days
    UNION ALL BY NAME SELECT dt, dn, courses * chapters * majors * papers * questions AS copies FROM answer_matches
    UNION ALL BY NAME SELECT dt, dn, true AS is_sale FROM sale_detail
)
GROUP BY dt, dn
HAVING member_rows + history_rows + answer_rows + sale_rows > 0
