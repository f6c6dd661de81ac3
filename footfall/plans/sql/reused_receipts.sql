, receipts AS (
    SELECT DISTINCT ON (id) id, customerId, retailerId, createdAt, scan_amount_proc AS amount, response IN (1, 3, 5) AS accepted
    FROM clean WHERE scan_amount_proc > 0 AND retailerId NOT IN (99999998, 99999999)
)
SELECT s.id, s.customerId, s.retailerId, s.createdAt, s.amount, e.id AS earlierId, e.customerId AS earlierCustomerId,
       CAST(s.accepted AND e.accepted AS INTEGER) AS bothAccepted
FROM receipts s JOIN receipts e
  ON e.retailerId = s.retailerId AND e.amount = s.amount AND e.customerId <> s.customerId
 AND (e.createdAt < s.createdAt OR (e.createdAt = s.createdAt AND e.id < s.id))
 AND e.createdAt >= s.createdAt - INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY e.createdAt DESC, e.id DESC) = 1
