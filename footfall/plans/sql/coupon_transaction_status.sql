SELECT t.id, t.customerId, t.couponId, c.endDate,
       CASE WHEN t.couponRedeemDateTime IS NOT NULL THEN 'used'
            WHEN c.endDate <= DATE '$as_of' THEN 'expired' ELSE 'open' END AS status
FROM coupon_transactions t JOIN coupon c ON c.id = t.couponId AND c.categorization = 1
WHERE CAST(t.createdAt AS DATE) <= DATE '$end_date'
