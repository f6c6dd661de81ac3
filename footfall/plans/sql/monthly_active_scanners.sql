SELECT CAST(date_trunc('month', "Date") AS DATE) AS month,
       monthname(date_trunc('month', "Date")) || '-' || CAST(year("Date") AS VARCHAR) AS Month_Year,
       count(DISTINCT customerId) AS activeCustomers,
       count(DISTINCT customerId) FILTER (WHERE response IN (1, 3, 5)) AS acceptingCustomers,
       count(*) AS keptScans
FROM clean GROUP BY 1, 2
