SELECT Day_of_Week, CAST(hour(createdAt) AS INTEGER) AS hour,
       count(*) AS keptScans, count(*) FILTER (WHERE response IN (1, 3, 5)) AS acceptedScans
FROM clean GROUP BY 1, 2
