SELECT u.id AS customerId, CAST(u.createdAt AS DATE) AS signupDate, f.firstScanDate,
       CAST(f.firstScanDate - CAST(u.createdAt AS DATE) AS INTEGER) AS daysToFirstScan
FROM customer_user u JOIN (SELECT customerId, min("Date") AS firstScanDate FROM clean GROUP BY customerId) f
  ON f.customerId = u.id
