SELECT * FROM (
    SELECT s.*,
           CASE WHEN s.response IS NULL THEN 'missing_response'
                WHEN s.response = 6 THEN 'void_response'
                WHEN CAST(s.createdAt AS DATE) > DATE '$end_date' THEN 'after_cutoff'
                WHEN (s.retailerId <> '' AND try_cast(s.retailerId AS BIGINT) IS NULL)
                  OR (s.billTotal <> '' AND try_cast(s.billTotal AS DOUBLE) IS NULL) THEN 'bad_value'
                WHEN d.retailerId IS NULL THEN 'unknown_retailer' END AS reason
    FROM customer_scans s
    LEFT JOIN dim d ON d.retailerId = CASE WHEN s.retailerId IS NULL OR s.retailerId = '' THEN 99999999
                                           ELSE try_cast(s.retailerId AS BIGINT) END
) t WHERE reason IS NOT NULL
