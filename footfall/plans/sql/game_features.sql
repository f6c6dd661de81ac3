SELECT coalesce(s.customerId, w.customerId) AS customerId, s.scardUsed, w.swheelUsed
FROM (
    SELECT customerId, count(id) AS scardUsed
    FROM scratch_card_transactions
    WHERE CAST(createdAt AS DATE) <= DATE '$end_date' AND customerId IS NOT NULL
    GROUP BY customerId
) s
FULL JOIN (
    SELECT customerId, count(id) AS swheelUsed
    FROM spin_wheel_transactions
    WHERE CAST(createdAt AS DATE) <= DATE '$end_date' AND customerId IS NOT NULL
    GROUP BY customerId
) w ON s.customerId = w.customerId
