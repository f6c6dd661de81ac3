, days AS (
    SELECT DISTINCT customerId, "Date" FROM clean WHERE customerId IS NOT NULL
),
snaps AS (
    SELECT last_day(CAST(m AS DATE)) AS snapshotDate
    FROM range(DATE '2021-01-01', DATE '2023-01-01', INTERVAL 1 MONTH) t(m)
    WHERE last_day(CAST(m AS DATE)) + 60 <= DATE '$end_date'
)
SELECT d.customerId, s.snapshotDate,
       CAST(s.snapshotDate - max(d."Date") FILTER (WHERE d."Date" <= s.snapshotDate) AS INTEGER) AS daysSinceLastScan,
       count(*) FILTER (WHERE d."Date" > s.snapshotDate - 90 AND d."Date" <= s.snapshotDate) AS visitDaysLast90,
       CAST(count(*) FILTER (WHERE d."Date" > s.snapshotDate AND d."Date" <= s.snapshotDate + 60) > 0 AS INTEGER)
           AS returnsWithin60
FROM days d CROSS JOIN snaps s
GROUP BY d.customerId, s.snapshotDate
HAVING min(d."Date") <= s.snapshotDate
