SELECT t.customerId, count(t.id) AS rewardUnlockCount,
       nullif(count(*) FILTER (WHERE t.rewardRedeemDateTime IS NOT NULL), 0) AS rewardUsedCount,
       nullif(count(*) FILTER (WHERE t.rewardRedeemDateTime IS NULL AND r.endDate <= DATE '$as_of'), 0)
           AS rewardExpired
FROM reward_transactions t JOIN rewards r ON r.id = t.rewardId AND r.categorization = 1
WHERE CAST(t.createdAt AS DATE) <= DATE '$end_date'
GROUP BY t.customerId
