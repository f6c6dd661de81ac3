, stops AS (
    SELECT DISTINCT customerId, "Date", retailerId FROM accepted WHERE retailerId NOT IN (99999998, 99999999)
),
totals AS (
    SELECT retailerId, count(*) AS trips FROM stops GROUP BY retailerId
),
pairs AS (
    SELECT a.retailerId AS retailerA, b.retailerId AS retailerB, count(*) AS trips
    FROM stops a JOIN stops b ON a.customerId = b.customerId AND a."Date" = b."Date" AND a.retailerId < b.retailerId
    GROUP BY ALL
)
SELECT p.retailerA, p.retailerB, p.trips, a.trips AS tripsA, b.trips AS tripsB,
       CAST(p.trips AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customerId, "Date" FROM stops)) / (a.trips * b.trips) AS lift
FROM pairs p JOIN totals a ON a.retailerId = p.retailerA JOIN totals b ON b.retailerId = p.retailerB
