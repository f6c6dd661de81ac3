SELECT CAST(row_number() OVER (ORDER BY usersReferred DESC, customerId ASC) AS INTEGER) AS rank,
       customerId, usersReferred
FROM (SELECT customerId, count(id) AS usersReferred FROM customer_points_transactions
      WHERE creditType = 12 AND customerId IS NOT NULL GROUP BY customerId) t
ORDER BY usersReferred DESC, customerId ASC
LIMIT 100
