SELECT courseid, coursename, count(*) AS carts, count(*) FILTER (is_paid) AS paid_carts,
    sum(price)::DECIMAL(20, 4) AS cart_money, sum(if(is_paid, price, 0))::DECIMAL(20, 4) AS paid_money,
    ((200 * paid_carts + carts) // (2 * carts) * 0.01)::DECIMAL(4, 2) AS rate, dt, dn
FROM carts_with_outcome
GROUP BY courseid, coursename, dt, dn
