SELECT customerId, count(id) AS usersReferred
FROM customer_points_transactions WHERE creditType = 12 AND customerId IS NOT NULL
GROUP BY customerId
