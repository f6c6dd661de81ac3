, accepted_days AS (SELECT DISTINCT customerId, "Date" FROM accepted),
gaps AS (
    SELECT customerId,
           CAST("Date" - lag("Date") OVER (PARTITION BY customerId ORDER BY "Date") AS DOUBLE) AS gap
    FROM accepted_days
)
SELECT g.customerId, round_even(avg(g.gap), 0) AS revisitInterval
FROM gaps g JOIN outcomes o USING (customerId)
WHERE o.userVisitCount > 2
GROUP BY g.customerId
