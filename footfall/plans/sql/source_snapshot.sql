SELECT 'customer_user' AS tableName, count(*) AS rows, CAST(13 AS INTEGER) AS columns FROM customer_user
UNION ALL
SELECT 'customer_scans' AS tableName, count(*) AS rows, CAST(7 AS INTEGER) AS columns FROM customer_scans
UNION ALL
SELECT 'retailers' AS tableName, count(*) AS rows, CAST(4 AS INTEGER) AS columns FROM retailers
UNION ALL
SELECT 'categories' AS tableName, count(*) AS rows, CAST(2 AS INTEGER) AS columns FROM categories
UNION ALL
SELECT 'customer_fcm' AS tableName, count(*) AS rows, CAST(4 AS INTEGER) AS columns FROM customer_fcm
UNION ALL
SELECT 'coupon_transactions' AS tableName, count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM coupon_transactions
UNION ALL
SELECT 'coupon' AS tableName, count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM coupon
UNION ALL
SELECT 'scratch_card_transactions' AS tableName, count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM scratch_card_transactions
UNION ALL
SELECT 'scan_win_transactions' AS tableName, count(*) AS rows, CAST(2 AS INTEGER) AS columns FROM scan_win_transactions
UNION ALL
SELECT 'notification_click' AS tableName, count(*) AS rows, CAST(1 AS INTEGER) AS columns FROM notification_click
UNION ALL
SELECT 'customer_gem_transactions' AS tableName, count(*) AS rows, CAST(4 AS INTEGER) AS columns FROM customer_gem_transactions
UNION ALL
SELECT 'customer_points_transactions' AS tableName, count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM customer_points_transactions
