SELECT customerId, count(*) AS delightTransfer
FROM engagement_log
WHERE source = 'transfer_delights' AND customerId IS NOT NULL
GROUP BY customerId
