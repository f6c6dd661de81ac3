SELECT device, count(*) AS registrations, count(DISTINCT customerId) AS customers,
       count(*) FILTER (WHERE reason = 'Token Invalidated By Script') AS uninstalls
FROM customer_fcm WHERE CAST(createdAt AS DATE) <= DATE '$end_date'
GROUP BY device
