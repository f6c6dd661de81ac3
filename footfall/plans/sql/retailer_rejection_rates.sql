SELECT retailerId, CAST(date_trunc('month', "Date") AS DATE) AS month,
       count(*) FILTER (WHERE response IN (1, 2, 3, 4, 5)) AS decidedScans,
       count(*) FILTER (WHERE response IN (2, 4)) AS rejectedScans,
       round_even(CAST(count(*) FILTER (WHERE response IN (2, 4)) AS DOUBLE)
                  / nullif(count(*) FILTER (WHERE response IN (1, 2, 3, 4, 5)), 0) * 100, 0) / 100 AS rejectShare
FROM clean GROUP BY retailerId, date_trunc('month', "Date")
