SELECT dn, teacherid, courseid, count(*) AS paid_carts, sum(price)::DECIMAL(20, 4) AS paid_money,
    dense_rank() OVER (PARTITION BY dn, teacherid ORDER BY sum(price) DESC)::INTEGER AS rk
FROM carts_with_outcome
WHERE is_paid AND teacherid IS NOT NULL
GROUP BY dn, teacherid, courseid
QUALIFY rk <= 3
