SELECT mallId,
       count(*) AS keptScans,
       count(*) FILTER (WHERE response IN (1, 3, 5)) AS acceptedScans,
       coalesce(CAST(sum(amount_dec) FILTER (WHERE response IN (1, 3, 5)) AS DOUBLE), 0.0) AS acceptedAmount,
       count(DISTINCT customerId) AS customers,
       count(DISTINCT (customerId, "Date")) AS visitDays
FROM clean GROUP BY mallId
