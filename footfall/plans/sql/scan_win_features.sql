SELECT customerId, count(*) AS scanwinParticipation,
       CAST(sum(isAwarded) AS BIGINT) AS scanwinCompletion
FROM scan_win_transactions WHERE customerId IS NOT NULL GROUP BY customerId
