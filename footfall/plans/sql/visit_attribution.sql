, visits AS (
    SELECT customerId, "Date", min(createdAt) AS start, coalesce(sum(scan_amount_proc) FILTER (WHERE response IN (1, 3, 5)), 0) AS amount
    FROM (SELECT DISTINCT ON (id) * FROM clean) GROUP BY ALL
),
contacts AS (
    SELECT customerId, createdAt, 'coupon_transactions' AS contact FROM coupon_transactions
    UNION ALL SELECT customerId, createdAt, 'reward_transactions' FROM reward_transactions
    UNION ALL SELECT customerId, createdAt, 'scratch_card_transactions' FROM scratch_card_transactions
    UNION ALL SELECT customerId, createdAt, 'spin_wheel_transactions' FROM spin_wheel_transactions
    UNION ALL SELECT customerId, createdAt, source FROM engagement_log WHERE source IN ('notification_click', 'news_feed_activity')
),
credited AS (
    SELECT v.*, c.contact FROM visits v LEFT JOIN contacts c
      ON c.customerId = v.customerId AND c.createdAt < v.start AND c.createdAt >= v.start - INTERVAL 168 HOUR
    QUALIFY row_number() OVER (PARTITION BY v.customerId, v."Date" ORDER BY c.createdAt DESC NULLS LAST, c.contact) = 1
)
SELECT CAST(date_trunc('month', "Date") AS DATE) AS month, coalesce(contact, 'none') AS contact, count(*) AS visits,
       count(DISTINCT customerId) AS customers, CAST(sum(amount) AS DOUBLE) AS amount
FROM credited GROUP BY ALL
