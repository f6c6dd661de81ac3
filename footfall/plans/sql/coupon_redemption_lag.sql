SELECT t.couponId, count(*) AS redemptions,
       median(epoch_us(t.couponRedeemDateTime) - epoch_us(t.createdAt)) / 86400000000.0 AS medianLagDays
FROM coupon_transactions t JOIN coupon c ON c.id = t.couponId AND c.categorization = 1
WHERE CAST(t.createdAt AS DATE) <= DATE '$end_date' AND t.couponRedeemDateTime IS NOT NULL
GROUP BY t.couponId
