SELECT customerId, count(id) AS scardUsed
FROM scratch_card_transactions
WHERE CAST(createdAt AS DATE) <= DATE '$end_date' AND customerId IS NOT NULL
GROUP BY customerId
