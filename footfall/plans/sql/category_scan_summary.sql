SELECT retailerCategory, count(*) AS acceptedScans,
       CAST(sum(amount_dec) AS DOUBLE) AS acceptedAmount, count(DISTINCT customerId) AS customers
FROM accepted GROUP BY retailerCategory
