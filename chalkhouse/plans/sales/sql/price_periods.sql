WITH prices AS (
    FROM sale_course_records
    WHERE courseid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY courseid, dt, dn ORDER BY line_id) = 1
),
marked AS (
    SELECT *, (
        SELECT max(dt) FROM prices e
        WHERE e.courseid = p.courseid AND e.dn = p.dn AND e.dt < p.dt AND e.money IS DISTINCT FROM p.money
    ) AS last_other_price
    FROM prices p
)
SELECT courseid, dn, money, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS listed_days,
    count(is_paid) AS carts, count(*) FILTER (is_paid) AS paid_carts
FROM marked
LEFT JOIN carts_with_outcome USING (courseid, dt, dn)
GROUP BY courseid, dn, money, last_other_price
