SELECT DISTINCT id, customerId, retailerId, mallId, billTotal, response, createdAt, scan_amount_proc, "Date"
FROM clean
