SELECT customerId, "Date", count(*) AS scans,
       count(*) FILTER (WHERE response IN (1, 3, 5)) AS acceptedScans
FROM clean GROUP BY customerId, "Date"
