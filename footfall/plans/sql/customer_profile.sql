SELECT id AS customerId,
       CAST(DATE '$as_of' - CAST(createdAt AS DATE) AS INTEGER) AS customerLifetime,
       preferredMallId, userName, firstName, lastName, lastLogin, email, gender, dob, source, tierId, isActive
FROM customer_user
