SELECT t.couponId, c.endDate, count(*) AS unlocks,
       count(*) FILTER (WHERE t.couponRedeemDateTime IS NOT NULL) AS used,
       count(*) FILTER (WHERE t.couponRedeemDateTime IS NULL AND c.endDate <= DATE '$as_of') AS expired,
       count(DISTINCT t.customerId) AS customers
FROM coupon_transactions t JOIN coupon c ON c.id = t.couponId AND c.categorization = 1
WHERE CAST(t.createdAt AS DATE) <= DATE '$end_date'
GROUP BY t.couponId, c.endDate
