, snapshots AS (
    SELECT CAST(d - INTERVAL 1 DAY AS DATE) AS snapshotDate
    FROM generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2023-01-01', INTERVAL 1 MONTH) g(d)
)
SELECT s.snapshotDate, c.customerId,
       count(*) FILTER (WHERE response = 0) AS refute,
       count(*) FILTER (WHERE response = 1) AS directSuccess,
       count(*) FILTER (WHERE response = 2) AS directReject,
       count(*) FILTER (WHERE response = 3) AS refuteSuccess,
       count(*) FILTER (WHERE response = 4) AS refuteReject,
       count(*) FILTER (WHERE response = 5) AS manualSuccess,
       count(DISTINCT c."Date") AS userVisitCount,
       count(DISTINCT c.id) AS scanCount
FROM snapshots s JOIN clean c ON c."Date" <= s.snapshotDate
GROUP BY s.snapshotDate, c.customerId
