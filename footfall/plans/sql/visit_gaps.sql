SELECT customerId, "Date",
       lag("Date") OVER (PARTITION BY customerId ORDER BY "Date") AS previousDate,
       CAST("Date" - lag("Date") OVER (PARTITION BY customerId ORDER BY "Date") AS INTEGER) AS gapDays
FROM visit_days
