SELECT "Date",
       count(*) FILTER (WHERE response = 0) AS refute,
       count(*) FILTER (WHERE response = 1) AS directSuccess,
       count(*) FILTER (WHERE response = 2) AS directReject,
       count(*) FILTER (WHERE response = 3) AS refuteSuccess,
       count(*) FILTER (WHERE response = 4) AS refuteReject,
       count(*) FILTER (WHERE response = 5) AS manualSuccess,
       count(*) AS keptScans,
       count(DISTINCT customerId) AS customers
FROM clean GROUP BY "Date"
