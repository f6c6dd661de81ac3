SELECT customerId,
       max(mallId) FILTER (WHERE rk = 1) AS preferredMall1,
       max(mallId) FILTER (WHERE rk = 2) AS preferredMall2,
       max(mallId) FILTER (WHERE rk = 3) AS preferredMall3
FROM (SELECT customerId, mallId,
             row_number() OVER (PARTITION BY customerId ORDER BY count(*) DESC, mallId ASC) AS rk
      FROM accepted WHERE mallId IS NOT NULL GROUP BY customerId, mallId) t
GROUP BY customerId
