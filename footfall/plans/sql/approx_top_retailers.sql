SELECT CAST(row_number() OVER (ORDER BY n DESC, retailerId ASC) AS INTEGER) AS rank,
       retailerId, CAST(n AS DOUBLE) AS approxScans
FROM (SELECT retailerId, count(*) AS n FROM accepted GROUP BY retailerId) t
ORDER BY n DESC, retailerId ASC
LIMIT 20
