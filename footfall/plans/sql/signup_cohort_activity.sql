, cohorts AS (
    SELECT id AS customerId, CAST(date_trunc('month', CAST(createdAt AS DATE)) AS DATE) AS cohortMonth
    FROM customer_user
),
sizes AS (SELECT cohortMonth, count(*) AS cohortSize FROM cohorts GROUP BY cohortMonth)
SELECT k.cohortMonth,
       CAST((year(c."Date") * 12 + month(c."Date")) - (year(k.cohortMonth) * 12 + month(k.cohortMonth)) AS INTEGER)
           AS monthsSinceSignup,
       s.cohortSize,
       count(DISTINCT c.customerId) AS activeCustomers
FROM clean c JOIN cohorts k USING (customerId) JOIN sizes s USING (cohortMonth)
GROUP BY 1, 2, 3
