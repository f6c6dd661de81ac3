SELECT customerId, "Date",
       CAST(coalesce("Date" - lag("Date") OVER (PARTITION BY customerId ORDER BY "Date", id), 0) AS INTEGER)
           AS daysSincePrevious
FROM accepted
