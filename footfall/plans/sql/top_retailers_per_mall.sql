SELECT mallId, CAST(rk AS INTEGER) AS rank, retailerName, acceptedScans
FROM (SELECT mallId, retailerName, count(*) AS acceptedScans,
             row_number() OVER (PARTITION BY mallId ORDER BY count(*) DESC, retailerName ASC) AS rk
      FROM accepted WHERE mallId IS NOT NULL GROUP BY mallId, retailerName) t
WHERE rk <= 5
