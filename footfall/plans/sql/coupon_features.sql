SELECT t.customerId, count(t.id) AS couponUnlockCount,
       nullif(count(*) FILTER (WHERE t.couponRedeemDateTime IS NOT NULL), 0) AS couponUsedCount,
       nullif(count(*) FILTER (WHERE t.couponRedeemDateTime IS NULL AND c.endDate <= DATE '$as_of'), 0)
           AS couponExpired
FROM coupon_transactions t JOIN coupon c ON c.id = t.couponId AND c.categorization = 1
WHERE CAST(t.createdAt AS DATE) <= DATE '$end_date'
GROUP BY t.customerId
