SELECT courseid, dn, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM cart_records
GROUP BY courseid, dn
QUALIFY share >= 0.02
