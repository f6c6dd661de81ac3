SELECT mallId, "Date",
       count(*) AS keptScans,
       count(*) FILTER (WHERE response IN (1, 3, 5)) AS acceptedScans
FROM clean GROUP BY mallId, "Date"
