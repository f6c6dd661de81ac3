, redemptions AS (
    SELECT t.couponId, t.customerId, CAST(t.couponRedeemDateTime AS DATE) AS day
    FROM coupon_transactions t JOIN coupon c ON c.id = t.couponId AND c.categorization = 1
    WHERE CAST(t.couponRedeemDateTime AS DATE) <= DATE '$end_date' - 7
),
visited AS (
    SELECT r.*, EXISTS (SELECT 1 FROM visit_days v WHERE v.customerId = r.customerId AND r.day - v."Date" BETWEEN 1 AND 7) AS before,
           EXISTS (SELECT 1 FROM visit_days v WHERE v.customerId = r.customerId AND v."Date" - r.day BETWEEN 1 AND 7) AS after
    FROM redemptions r
)
SELECT couponId, count(*) AS redemptions, count(*) FILTER (WHERE before) AS visitedBefore, count(*) FILTER (WHERE after) AS visitedAfter,
       CAST(count(*) FILTER (WHERE after) - count(*) FILTER (WHERE before) AS DOUBLE) / count(*) AS visitLift
FROM visited GROUP BY couponId
