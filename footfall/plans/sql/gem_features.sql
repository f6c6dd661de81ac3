SELECT customerId, CAST(sum(value) AS BIGINT) AS gemsUsed
FROM customer_gem_transactions WHERE type = 2 AND debitType <> 1 AND customerId IS NOT NULL
GROUP BY customerId
