SELECT id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT id, customerId, retailerId, mallId, billTotal, response, createdAt, count(*) AS n
      FROM customer_scans GROUP BY ALL) t
GROUP BY id HAVING sum(n) >= 2
