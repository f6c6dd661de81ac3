SELECT customerId, monthsScanned, monthSpan,
       CASE WHEN monthSpan = 0 THEN NULL ELSE 100.0 * monthsScanned / monthSpan END AS Regularity
FROM (SELECT customerId, count(DISTINCT date_trunc('month', "Date")) AS monthsScanned,
             round_even((max("Date") - min("Date")) / 30.436875, 0) AS monthSpan
      FROM clean GROUP BY customerId) t
