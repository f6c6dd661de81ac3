SELECT customerId, count(*) AS newsFeedInteraction
FROM engagement_log
WHERE source = 'news_feed_activity' AND customerId IS NOT NULL
GROUP BY customerId
