, profile AS (
    SELECT id AS customerId,
           CAST(DATE '$as_of' - CAST(createdAt AS DATE) AS INTEGER) AS customerLifetime,
           preferredMallId, userName, firstName, lastName, lastLogin, email, gender, dob, source, tierId, isActive
    FROM customer_user
),
device_block AS (
    SELECT customerId, count(DISTINCT device) AS Number_devices,
           count(*) FILTER (WHERE reason = 'Token Invalidated By Script') AS uninstallCount,
           CAST(CASE WHEN count(DISTINCT device) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS isMultiSource
    FROM customer_fcm WHERE CAST(createdAt AS DATE) <= DATE '$end_date' GROUP BY customerId
),
coupon_block AS (
    SELECT t.customerId, count(t.id) AS couponUnlockCount,
           nullif(count(*) FILTER (WHERE t.couponRedeemDateTime IS NOT NULL), 0) AS couponUsedCount,
           nullif(count(*) FILTER (WHERE t.couponRedeemDateTime IS NULL AND c.endDate <= DATE '$as_of'), 0)
               AS couponExpired
    FROM coupon_transactions t JOIN coupon c ON c.id = t.couponId AND c.categorization = 1
    WHERE CAST(t.createdAt AS DATE) <= DATE '$end_date' GROUP BY t.customerId
),
reward_block AS (
    SELECT t.customerId, count(t.id) AS rewardUnlockCount,
           nullif(count(*) FILTER (WHERE t.rewardRedeemDateTime IS NOT NULL), 0) AS rewardUsedCount,
           nullif(count(*) FILTER (WHERE t.rewardRedeemDateTime IS NULL AND c.endDate <= DATE '$as_of'), 0)
               AS rewardExpired
    FROM reward_transactions t JOIN rewards c ON c.id = t.rewardId AND c.categorization = 1
    WHERE CAST(t.createdAt AS DATE) <= DATE '$end_date' GROUP BY t.customerId
),
scratch_block AS (
    SELECT customerId, count(id) AS scardUsed FROM scratch_card_transactions
    WHERE CAST(createdAt AS DATE) <= DATE '$end_date' GROUP BY customerId
),
wheel_block AS (
    SELECT customerId, count(id) AS swheelUsed FROM spin_wheel_transactions
    WHERE CAST(createdAt AS DATE) <= DATE '$end_date' GROUP BY customerId
),
transfer_block AS (
    SELECT customerId, count(id) AS delightTransfer FROM engagement_log
    WHERE source = 'transfer_delights' AND customerId IS NOT NULL GROUP BY customerId
),
feed_block AS (
    SELECT customerId, count(id) AS newsFeedInteraction FROM engagement_log
    WHERE source = 'news_feed_activity' AND customerId IS NOT NULL GROUP BY customerId
),
scanwin_block AS (
    SELECT customerId, count(*) AS scanwinParticipation, CAST(sum(isAwarded) AS BIGINT) AS scanwinCompletion
    FROM scan_win_transactions WHERE customerId IS NOT NULL GROUP BY customerId
),
click_block AS (
    SELECT userId AS customerId, count(*) AS notificationClicked FROM notification_click
    WHERE userId IS NOT NULL GROUP BY userId
),
gem_block AS (
    SELECT customerId, CAST(sum(value) AS BIGINT) AS gemsUsed FROM customer_gem_transactions
    WHERE type = 2 AND debitType <> 1 GROUP BY customerId
),
referral_block AS (
    SELECT customerId, count(id) AS usersReferred FROM customer_points_transactions
    WHERE creditType = 12 GROUP BY customerId
)
SELECT p.*,
       s.refute, s.directSuccess, s.directReject, s.refuteSuccess, s.refuteReject, s.manualSuccess,
       s.userVisitCount, s.scanCount, s.shoppingInterval, s.firstScan, s.lastScan, s.numberMalls,
       s.totalCategories, s.totalRetailers, s.totalScanAmount, s.averageScanAmount, s.isRisky,
       s.refuteSuccessRate, s.refuteRejectPercent, s.preferredCategory1, s.preferredCategory2,
       s.preferredCategory3, s.preferredretailer1, s.preferredretailer2, s.preferredretailer3,
       d.Number_devices, d.uninstallCount, d.isMultiSource,
       c.couponUnlockCount, c.couponUsedCount, c.couponExpired,
       e.rewardUnlockCount, e.rewardUsedCount, e.rewardExpired, g.scardUsed, h.swheelUsed,
       w.scanwinParticipation, w.scanwinCompletion, k.notificationClicked,
       t.delightTransfer, f.newsFeedInteraction, m.gemsUsed, r.usersReferred
FROM profile p
LEFT JOIN scan_block s USING (customerId)
LEFT JOIN device_block d USING (customerId)
LEFT JOIN coupon_block c USING (customerId)
LEFT JOIN reward_block e USING (customerId)
LEFT JOIN scratch_block g USING (customerId)
LEFT JOIN wheel_block h USING (customerId)
LEFT JOIN transfer_block t USING (customerId)
LEFT JOIN feed_block f USING (customerId)
LEFT JOIN scanwin_block w USING (customerId)
LEFT JOIN click_block k USING (customerId)
LEFT JOIN gem_block m USING (customerId)
LEFT JOIN referral_block r USING (customerId)
WHERE s.customerId IS NOT NULL OR d.customerId IS NOT NULL OR c.customerId IS NOT NULL
   OR g.customerId IS NOT NULL OR w.customerId IS NOT NULL OR k.customerId IS NOT NULL
   OR m.customerId IS NOT NULL OR r.customerId IS NOT NULL
   OR e.customerId IS NOT NULL OR h.customerId IS NOT NULL OR t.customerId IS NOT NULL OR f.customerId IS NOT NULL
