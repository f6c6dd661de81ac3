SELECT userId AS customerId, count(*) AS notificationClicked
FROM notification_click WHERE userId IS NOT NULL GROUP BY userId
