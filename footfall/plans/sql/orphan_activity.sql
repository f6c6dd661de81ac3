SELECT source, customerId, count(*) AS rows FROM (
    SELECT 'customer_scans' AS source, customerId FROM customer_scans
    UNION ALL SELECT 'customer_fcm', customerId FROM customer_fcm
    UNION ALL SELECT 'coupon_transactions', customerId FROM coupon_transactions
    UNION ALL SELECT 'scratch_card_transactions', customerId FROM scratch_card_transactions
    UNION ALL SELECT 'scan_win_transactions', customerId FROM scan_win_transactions
    UNION ALL SELECT 'notification_click', userId FROM notification_click
    UNION ALL SELECT 'customer_gem_transactions', customerId FROM customer_gem_transactions
    UNION ALL SELECT 'customer_points_transactions', customerId FROM customer_points_transactions
) t
WHERE customerId IS NOT NULL AND customerId NOT IN (SELECT id FROM customer_user)
GROUP BY source, customerId
