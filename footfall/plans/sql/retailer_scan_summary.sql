SELECT c.retailerId, d.retailerName,
       count(*) AS keptScans,
       count(*) FILTER (WHERE response IN (1, 3, 5)) AS acceptedScans,
       count(*) FILTER (WHERE response IN (2, 4)) AS rejectedScans,
       coalesce(CAST(sum(amount_dec) FILTER (WHERE response IN (1, 3, 5)) AS DOUBLE), 0.0) AS acceptedAmount,
       count(DISTINCT c.customerId) AS customers
FROM clean c JOIN dim d ON d.retailerId = c.retailerId
GROUP BY c.retailerId, d.retailerName
