SELECT customerId, count(DISTINCT device) AS Number_devices,
       count(*) FILTER (WHERE reason = 'Token Invalidated By Script') AS uninstallCount,
       CAST(CASE WHEN count(DISTINCT device) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS isMultiSource
FROM customer_fcm
WHERE CAST(createdAt AS DATE) <= DATE '$end_date' AND customerId IS NOT NULL
GROUP BY customerId
